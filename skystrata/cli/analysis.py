"""Analysis commands that read the lakehouse without modifying Bronze, Silver or Gold."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from skystrata.catalog import QUERIES
from skystrata.cli.options import (
    OUTPUT_OPTION,
    ROOT_OPTION,
    CommandRegistry,
    deliver,
    option,
)
from skystrata.models.outcomes import CANCELLATION, LATE_DEPARTURE, StoredModel
from skystrata.models.route_clusters import publish_clusters
from skystrata.monitoring.health import run_health_check
from skystrata.plans.lakehouse import Lakehouse
from skystrata.plans.monitor import get_monitoring_report_builders
from skystrata.reports.star import FACT_TABLE
from skystrata.tables.versioned import TableSet, VersionedTable

_PREDICTION_TARGETS = {"late-departure": LATE_DEPARTURE, "cancellation": CANCELLATION}
_OUTCOME_OPTION = option(
    "outcome", "what the model predicts", choices=_PREDICTION_TARGETS
)

commands = CommandRegistry()


@commands.add(ROOT_OPTION)
def health(spark: SparkSession, root: str) -> int:
    """Write the five daily health checks to ROOT/health, and fail unless the latest day passes all of them."""
    lakehouse = Lakehouse(spark, root)
    report_table = VersionedTable(spark, f"{root}/health")
    return int(
        not run_health_check(
            lakehouse.raw.read(), lakehouse.workflow.task_runs.read(), report_table
        ).healthy
    )


@commands.add(
    ROOT_OPTION,
    option(
        "--year",
        "the year of the flights, which events do not carry",
        type=int,
        required=True,
    ),
    option("--only", "the reports to build, instead of all", nargs="+"),
)
def monitor(
    spark: SparkSession, root: str, year: int, only: Sequence[str] | None
) -> None:
    """Write the data quality, drift, completeness, run and capacity reports to ROOT/monitoring."""
    builders = get_monitoring_report_builders(
        Lakehouse(spark, root), datetime.now(UTC), year
    )
    if unknown := set(only or ()) - set(builders):
        raise ValueError(
            f"there are no reports {sorted(unknown)}; choose from {sorted(builders)}"
        )
    TableSet(spark, f"{root}/monitoring").build(
        {name: builders[name] for name in only or builders}
    )


@commands.add(option("statement", "Spark SQL"), ROOT_OPTION, OUTPUT_OPTION)
def sql(spark: SparkSession, statement: str, root: str, output: str | None) -> None:
    """Run SQL with the lakehouse tables and saved business and monitoring reports registered as temp views.

    The tables are bronze_raw, bronze_valid, quarantine, silver, fact_flights, dim_carrier, dim_airport and
    dim_date.
    """
    report_sets = (
        TableSet(spark, f"{root}/{subdir}").read()
        for subdir in ("reports", "monitoring", "drift", "cohorts")
    )
    for tables in (Lakehouse(spark, root).tables(), *report_sets):
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
    deliver(spark.sql(statement), output)


@commands.add(
    _OUTCOME_OPTION,
    ROOT_OPTION,
    option("--last-month", "later months are held out", type=int, default=6),
)
def train(spark: SparkSession, outcome: str, root: str, last_month: int) -> None:
    """Train a model on the fact table, save it to ROOT/models/OUTCOME and log its holdout metrics."""
    fact_df = Lakehouse(spark, root).gold.table(FACT_TABLE)
    StoredModel(spark, f"{root}/models/{outcome}", _PREDICTION_TARGETS[outcome]).train(
        fact_df, last_month
    )


@commands.add(
    _OUTCOME_OPTION,
    ROOT_OPTION,
    option("--flights", "Parquet data of scheduled flights", required=True),
    OUTPUT_OPTION,
)
def score(
    spark: SparkSession, outcome: str, root: str, flights: str, output: str | None
) -> None:
    """Score flights with the latest saved model, adding the predicted probability."""
    model = StoredModel(spark, f"{root}/models/{outcome}", _PREDICTION_TARGETS[outcome])
    deliver(model.score(spark.read.parquet(flights)), output)


@commands.add(
    ROOT_OPTION, option("--clusters", "the number of cohorts", type=int, default=4)
)
def cohorts(spark: SparkSession, root: str, clusters: int) -> None:
    """Cluster similar routes, write the clusters to ROOT/cohorts and show their centroids."""
    cohort_tables = TableSet(spark, f"{root}/cohorts")
    publish_clusters(
        Lakehouse(spark, root).gold.table(FACT_TABLE), cohort_tables, clusters
    )
    cohort_tables.table("cluster_centres").orderBy("cluster_id").show(clusters)


@commands.add(
    option("name", "one of: %(choices)s", choices=QUERIES, metavar="NAME"),
    option("--data", "a folder with the five input tables", required=True),
    OUTPUT_OPTION,
)
def query(spark: SparkSession, name: str, data: str, output: str | None) -> None:
    """Run a named query against a directory of input tables without modifying them."""
    deliver(QUERIES[name](spark, data), output)
