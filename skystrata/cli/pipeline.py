"""Pipeline commands for scheduled jobs."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from skystrata.cli.options import (
    HUB_OPTION,
    HUB_CONFIG_OPTION,
    OUTPUT_OPTION,
    ROOT_OPTION,
    CommandRegistry,
    deliver,
    option,
)
from skystrata.monitoring.duplicates import detect_resent_files
from skystrata.plans.gold import (
    cluster_fact,
    publish_reports,
    refresh_route_mart,
    open_route_mart,
)
from skystrata.plans.lakehouse import Lakehouse
from skystrata.plans.publish import REJECT_SCHEMA, Exports
from skystrata.plans.publish import publish as publish_exports
from skystrata.plans.silver import compact as compact_table
from skystrata.plans.trace import load_and_trace
from skystrata.reports.star import FACT_TABLE
from skystrata.schema import TASK_TIMEOUT_SECONDS
from skystrata.sources.exports import read_export_lines
from skystrata.sources.hub import FolderHub, open_hub
from skystrata.streaming import flights, resends, traffic
from skystrata.tables.append import AppendTable
from skystrata.tables.keyed import open_keyed_table
from skystrata.tables.versioned import TableSet

_EXPORTS_OPTION = option(
    "--exports", "a CSV file, a folder of them or a glob", required=True
)

# Each function takes the message stream, the view's path and the Silver flights, updates the view and returns its rows.
_LIVE_VIEWS = {
    "flight-updates": lambda messages, path, _: flights.track_flight_states(
        messages, path
    ).read(),
    "carrier-figures": lambda messages, path, _: flights.track_carrier_figures(
        messages, path
    ).read(),
    "hourly-quality": lambda messages, path, _: traffic.track_hourly_quality(
        messages, path
    ).read(),
    "send-sessions": lambda messages, path, _: traffic.track_send_sessions(
        messages, path
    ).read(),
    "busy-routes": lambda messages, path, _: traffic.get_busy_routes(
        traffic.track_busy_routes(messages, path)
    ),
    "resends": lambda messages, path, _: resends.track_resends(messages, path).read(),
    "delay-alerts": lambda messages, path, history: flights.emit_delay_alerts(
        messages, history, path
    ).read(),
}
# Tables under the root that, like Silver, accumulate files and superseded rows with every update.
_DERIVED_TABLES = (
    "route_mart",
    "live/carrier-figures/flights",
    "live/carrier-figures/figures",
    "live/hourly-quality/metrics",
    "live/send-sessions/sessions",
    "live/resends/matches",
)

commands = CommandRegistry()
logger = logging.getLogger(__name__)


@commands.add(
    ROOT_OPTION,
    option(
        "--snapshot",
        "Parquet data with the Silver columns and one row per flight",
        required=True,
    ),
)
def init(spark: SparkSession, root: str, snapshot: str) -> None:
    """Bootstrap a new lakehouse from an existing Silver snapshot, leaving the snapshot in place."""
    Lakehouse(spark, root).silver.start_from(snapshot)


@commands.add(_EXPORTS_OPTION, OUTPUT_OPTION)
def check_exports(spark: SparkSession, exports: str, output: str | None) -> None:
    """Check CSV exports for full or partial duplicates of earlier exports before publishing."""
    lines_df = read_export_lines(spark, exports)
    files_df = detect_resent_files(lines_df).join(
        lines_df.select("file_id", "file_path").distinct(), "file_id"
    )
    deliver(files_df.orderBy("file_id"), output)


@commands.add(ROOT_OPTION, _EXPORTS_OPTION, HUB_OPTION, HUB_CONFIG_OPTION)
def publish(
    spark: SparkSession, root: str, exports: str, hub: str, hub_options: dict | None
) -> None:
    """Publish each CSV export record to the hub as a JSON event.

    Oversized records are listed in ROOT/rejects and do not block other records.
    """
    rejects_table = AppendTable(spark, f"{root}/rejects", REJECT_SCHEMA)
    records = Exports(read_export_lines(spark, exports))
    logger.info(
        "%s", publish_exports(records, open_hub(spark, hub, hub_options), rejects_table)
    )


@commands.add(
    ROOT_OPTION, _EXPORTS_OPTION, option("--hub", "a hub folder", required=True)
)
def load(spark: SparkSession, root: str, exports: str, hub: str) -> None:
    """Load CSV exports into Silver and write each record's outcome to ROOT/trace."""
    load_and_trace(exports, FolderHub(spark, hub), Lakehouse(spark, root)).groupBy(
        "fate"
    ).count().show()


@commands.add(
    ROOT_OPTION,
    HUB_OPTION,
    HUB_CONFIG_OPTION,
    option(
        "--task-limit",
        "the seconds after which a task is stopped",
        type=float,
        default=TASK_TIMEOUT_SECONDS,
    ),
    option(
        "--trigger",
        "how the run was started, for the log",
        choices=["MANUAL", "SCHEDULED"],
        default="MANUAL",
    ),
)
def refresh(
    spark: SparkSession,
    root: str,
    hub: str,
    hub_options: dict | None,
    task_limit: float,
    trigger: str,
) -> int:
    """Process new messages through Bronze, Silver and Gold, and validate the result."""
    lakehouse = Lakehouse(spark, root, task_limit_seconds=task_limit)
    lakehouse.refresh(open_hub(spark, hub, hub_options).stream, trigger)
    validation = lakehouse.validate()
    validation.counts.show(truncate=False)
    return int(bool(validation.problems))


@commands.add(
    ROOT_OPTION,
    HUB_OPTION,
    HUB_CONFIG_OPTION,
    option(
        "--resume",
        "the checkpoint is lost: skip what Bronze holds",
        action="store_true",
    ),
)
def ingest(
    spark: SparkSession, root: str, hub: str, hub_options: dict | None, resume: bool
) -> None:
    """Run only the first refresh task: ingest new messages into Bronze and route them."""
    Lakehouse(spark, root).ingest(open_hub(spark, hub, hub_options).stream(), resume)


@commands.add(
    ROOT_OPTION,
    option(
        "--key", "the columns that identify a flight, for a new Silver table", nargs="+"
    ),
)
def merge(spark: SparkSession, root: str, key: Sequence[str] | None) -> None:
    """Run only the second refresh task: merge new valid rows into Silver."""
    Lakehouse(spark, root, key).merge_silver()


@commands.add(ROOT_OPTION)
def gold(spark: SparkSession, root: str) -> None:
    """Run only the third refresh task: rebuild the star schema if Silver has changed."""
    Lakehouse(spark, root).refresh_gold()


@commands.add(ROOT_OPTION)
def mart(spark: SparkSession, root: str) -> None:
    """Incrementally refresh ROOT/route_mart for each route and day with changed flights."""
    refresh_route_mart(
        Lakehouse(spark, root).silver, open_route_mart(spark, f"{root}/route_mart")
    )


@commands.add(ROOT_OPTION)
def reports(spark: SparkSession, root: str) -> None:
    """Write the ten business reports to ROOT/reports."""
    fact_df = Lakehouse(spark, root).gold.table(FACT_TABLE)
    publish_reports(fact_df, TableSet(spark, f"{root}/reports")).show(truncate=False)


@commands.add(
    ROOT_OPTION,
    option(
        "--columns",
        "the columns that queries filter by",
        nargs="+",
        default=["month_num", "origin_code"],
    ),
    option("--files", "the number of files to write", type=int, required=True),
)
def cluster(spark: SparkSession, root: str, columns: Sequence[str], files: int) -> None:
    """Cluster the Gold fact table so that filters on any of the given columns skip most files."""
    gold_tables = Lakehouse(spark, root).gold
    cluster_fact(gold_tables.table(FACT_TABLE), gold_tables, columns, files).orderBy(
        "file_no"
    ).show(files)


@commands.add(
    ROOT_OPTION,
    option(
        "--min-bytes",
        "leave out the months with fewer bytes of superseded keys",
        type=int,
        default=0,
    ),
)
def compact(spark: SparkSession, root: str, min_bytes: int) -> None:
    """Compact the changed month partitions of Silver, the mart and the live views, dropping superseded rows."""
    logger.info("silver: %s", compact_table(Lakehouse(spark, root).silver, min_bytes))
    for name in _DERIVED_TABLES:
        if table := open_keyed_table(spark, f"{root}/{name}"):
            logger.info("%s: %s", name, compact_table(table, min_bytes))


@commands.add(
    option("view", "the view to update", choices=_LIVE_VIEWS),
    ROOT_OPTION,
    HUB_OPTION,
    HUB_CONFIG_OPTION,
    OUTPUT_OPTION,
)
def live(
    spark: SparkSession,
    view: str,
    root: str,
    hub: str,
    hub_options: dict | None,
    output: str | None,
) -> None:
    """Refresh the streaming view stored in ROOT/live/VIEW and show it."""
    messages = open_hub(spark, hub, hub_options).stream()
    deliver(
        _LIVE_VIEWS[view](
            messages, f"{root}/live/{view}", Lakehouse(spark, root).silver.read()
        ),
        output,
    )
