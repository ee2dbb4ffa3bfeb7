"""Gold layer: publish the star schema, the daily route mart and the materialized reports."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from skystrata.operators import layout
from skystrata.reports.pack import REPORT_PACK, build_report_inputs
from skystrata.reports.star import (
    AIRPORT_DETAIL_COLUMNS,
    DATE_KEY,
    DIMENSIONS,
    FACT_TABLE,
    ROUTE_DAY_KEY,
    daily_route_totals,
    fact_flights,
)
from skystrata.runtime.scratch import staged
from skystrata.runtime.session import run_concurrently
from skystrata.schema import (
    BIGINT,
    BUSINESS_KEY,
    ROUTE_KEY,
    SILVER_SCHEMA,
    build_schema,
)
from skystrata.tables.keyed import KeyedTable, refresh_aggregate
from skystrata.tables.versioned import TableSet


def refresh_star(silver: KeyedTable, gold: TableSet) -> None:
    """Rebuild the fact and dimension tables from one Silver version, publish them atomically and register SQL views.

    Silver is read once: the dimensions are built from the fact table's files, which also store the extra columns
    they need. Any existing clustering of the fact table is preserved.
    """
    silver_version = silver.version()
    clustering = gold.version().notes.get("layout")
    flights = silver.read(silver_version)
    fact = flights.select(*fact_flights(flights).columns, *AIRPORT_DETAIL_COLUMNS)
    if clustering:
        fact = layout.cluster_by_columns(staged(fact), key=BUSINESS_KEY, **clustering)
    with gold.release(silver_version=silver_version.number, layout=clustering) as write:
        stored_fact = write(FACT_TABLE, fact, unlisted=AIRPORT_DETAIL_COLUMNS)
        run_concurrently(
            gold.spark,
            *(
                partial(write, name, build(stored_fact))
                for name, build in DIMENSIONS.items()
            ),
        )
    gold.register_views()


def is_current(gold: TableSet, silver: KeyedTable) -> bool:
    """Return whether the star schema is up to date with Silver. Compacting Silver does not make it stale."""
    source_version = gold.version().notes.get("silver_version")
    return source_version is not None and source_version >= silver.version().changed_in


def open_route_mart(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table that stores ``daily_route_totals``."""
    group_fields = (SILVER_SCHEMA[name] for name in ROUTE_DAY_KEY)
    columns = build_schema(
        group_fields, flights=BIGINT, cancelled_flights=BIGINT, delay_minutes=BIGINT
    )
    return KeyedTable(spark, path, [*DATE_KEY, *ROUTE_KEY], columns)


def refresh_route_mart(silver: KeyedTable, mart: KeyedTable) -> None:
    """Build the daily route mart, or incrementally update the route-days changed since the last refresh."""
    refresh_aggregate(mart, silver, daily_route_totals)


def publish_reports(fact: DataFrame, target: TableSet) -> DataFrame:
    """Atomically replace the ten report tables; return each report's row count and headline metric."""
    inputs = build_report_inputs(fact)
    target.build(
        {
            name: partial(report.build, inputs[report.source])
            for name, report in REPORT_PACK.items()
        }
    )
    summaries = [
        df.selectExpr(
            f"'{name}' AS report_name",
            "count(*) AS row_count",
            f"double(max({REPORT_PACK[name].headline})) AS headline",
        )
        for name, df in target.read().items()
    ]
    return reduce(DataFrame.unionByName, summaries)


def cluster_fact(
    fact: DataFrame, gold: TableSet, columns: Sequence[str], num_files: int
) -> DataFrame:
    """Republish Gold with ``fact`` clustered by ``columns`` into ``num_files`` files; return per-file value ranges.

    Readers see the old layout until the new one is committed, and later refreshes preserve the new layout.
    """
    tables = gold.read() | {
        FACT_TABLE: layout.cluster_by_columns(fact, columns, num_files, BUSINESS_KEY)
    }
    with gold.release(
        **gold.version().notes
        | {"layout": {"columns": list(columns), "files": num_files}}
    ) as write:
        run_concurrently(
            gold.spark, *(partial(write, name, df) for name, df in tables.items())
        )
    return layout.compute_file_stats(gold.table(FACT_TABLE), columns)
