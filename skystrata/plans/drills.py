"""Operational drills: provoke a fault on real traffic, and show that the platform withstands it.

An empty quarantine or a quiet log proves nothing. Each drill works in a folder of its own, so it can run beside
production on the same storage.
"""

import json
from collections.abc import Callable
from copy import copy
from datetime import datetime
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, lit

from skystrata.functions.sql import aliased_columns
from skystrata.functions.times import timestamp_literal
from skystrata.operators.events import select_usable_flights
from skystrata.operators.joins import null_safe_join
from skystrata.plans import bronze
from skystrata.plans.bronze import ReconciliationError
from skystrata.plans.lakehouse import Lakehouse, compute_table_totals
from skystrata.plans.publish import REJECT_SCHEMA, Exports, publish
from skystrata.reports.star import FACT_TABLE
from skystrata.schema import (
    BRONZE_SCHEMA,
    BRONZE_TASK,
    BUSINESS_KEY,
    GOLD_TASK,
    KEY_FIELDS,
    MESSAGE_ID,
    ROW_NUMBER,
    SILVER_TASK,
    SOURCE_FIELDS,
    TEXT,
)
from skystrata.sources.hub import FolderHub
from skystrata.tables.append import AppendTable

# Each probe's tag, and the required fields that it leaves null.
PROBES = {
    "BAD_001": ("MONTH",),
    "BAD_002": ("ORIGIN",),
    "BAD_003": ("DEST",),
    "BAD_004": ("MONTH", "ORIGIN", "DEST"),
}
PROBE_FILE_ID = -1
TRAFFIC = "traffic"


class InducedFailure(Exception):
    """The fault that a drill causes on purpose."""


class DrillError(Exception):
    """The platform did not react to a fault as it must."""


def crash() -> None:
    """As a table's ``before_commit``: die at the worst moment, with the files written and nothing published."""
    raise InducedFailure("stopped before committing")


def build_probe_events(spark: SparkSession) -> DataFrame:
    """Traceable bad events, ready for ``Hub.send``. Their tag is their ``_row_num``."""
    filler = {
        field.source: "PROBE" if field.data_type == TEXT else "1"
        for field in SOURCE_FIELDS
    }
    payloads = [
        json.dumps(filler | dict.fromkeys(missing) | {ROW_NUMBER.source: tag})
        for tag, missing in PROBES.items()
    ]
    return spark.tvf.posexplode(lit(payloads)).selectExpr(
        f"{PROBE_FILE_ID}L AS file_id",
        "pos + 1L AS row_num",
        "pos + 1L AS sequence",
        "col AS payload",
    )


def run_bad_events_drill(hub: FolderHub, lakehouse: Lakehouse) -> DataFrame:
    """Send the probes along with the hub's traffic, ingest, and count where each ended up.

    Probes are recognized by their lineage, since traffic may carry the same tags.
    """
    spark = hub.table.spark
    hub.send(build_probe_events(spark))
    lakehouse.ingest(hub.stream())

    probes = (
        hub.table.read()
        .where(f"file_id = {PROBE_FILE_ID}")
        .orderBy(desc("eh_offset"))
        .limit(len(PROBES))
        .selectExpr(
            *MESSAGE_ID, f"get_json_object(payload, '$.{ROW_NUMBER.source}') AS tag"
        )
    )
    captured = lakehouse.raw.read().selectExpr("*", "'raw' AS routed_to")
    stored = captured.unionByName(lakehouse.router.read(), allowMissingColumns=True)
    every_tag = spark.tvf.explode(lit([*PROBES, TRAFFIC])).toDF("tag")
    counts = aliased_columns(
        raw_rows="count_if(routed_to = 'raw')",
        valid_rows="count_if(routed_to = 'valid')",
        quarantined_rows="count_if(routed_to = 'quarantine')",
        null_month="count_if(routed_to = 'raw' AND month_num IS NULL)",
        null_origin="count_if(routed_to = 'raw' AND origin IS NULL)",
        null_dest="count_if(routed_to = 'raw' AND dest IS NULL)",
    )
    return (
        stored.join(broadcast(probes), list(MESSAGE_ID), "left")
        .unionByName(every_tag, allowMissingColumns=True)
        .groupBy(*aliased_columns(source_tag=f"coalesce(tag, '{TRAFFIC}')"))
        .agg(*counts)
    )


def run_duplicate_send_drill(
    exports: Exports, spark: SparkSession, root: str
) -> DataFrame:
    """Send all exports and refresh, twice over; return the fact with each flight's ``event_count``.

    Raises ``ReconciliationError`` if the second send changed the fact.
    """
    hub = FolderHub(spark, f"{root}/hub")
    lakehouse = Lakehouse(spark, root)
    rejects = AppendTable(spark, f"{root}/rejects", REJECT_SCHEMA)

    def send_and_refresh() -> DataFrame:
        publish(exports, hub, rejects)
        lakehouse.refresh(hub.stream)
        return lakehouse.gold.table(FACT_TABLE)

    exports.encode_once()
    first = send_and_refresh()
    second = send_and_refresh()
    if not _have_same_rows(first, second):
        raise ReconciliationError("sending the same exports again changed the fact")
    events = select_usable_flights(lakehouse.router.valid.read(), KEY_FIELDS)
    counts = events.groupBy(*BUSINESS_KEY).agg(*aliased_columns(event_count="count(*)"))
    return null_safe_join(second, counts, BUSINESS_KEY)


def run_source_outage_drill(
    spark: SparkSession,
    bronze_path: str,
    open_stream: Callable[[], DataFrame],
    root: str,
) -> AppendTable:
    """Resume the Bronze data at ``bronze_path`` three times: without a source, dying, and for good.

    Raises ``DrillError`` if one of the first two attempts changes Bronze, or if it passes although it had to fail.
    """
    table = AppendTable(spark, f"{root}/bronze", BRONZE_SCHEMA)
    checkpoint = f"{root}/checkpoint"
    table.start_from(bronze_path)
    rows_before = table.read().count()

    def fails(attempt: Callable[[], None], cause: type[Exception]) -> bool:
        failed = False
        try:
            attempt()
        except (cause, StreamingQueryException) as error:
            if not isinstance(error, cause) and cause.__name__ not in str(error):
                raise
            failed = True
        if table.read().count() != rows_before:
            raise DrillError(
                f"Bronze changed in the attempt that was to end with {cause.__name__}"
            )
        return failed

    unreachable = FolderHub(spark, f"{root}/unreachable")
    dying = copy(table)
    dying.before_commit = crash
    if not fails(
        lambda: bronze.resume_ingestion(unreachable.stream, table, checkpoint),
        FileNotFoundError,
    ):
        raise DrillError("an unreachable source went unnoticed")
    died = fails(
        lambda: bronze.resume_ingestion(open_stream, dying, checkpoint), InducedFailure
    )
    bronze.resume_ingestion(open_stream, table, checkpoint)
    if not died and table.read().count() != rows_before:
        raise DrillError(
            "the attempt that was to die passed, although there were messages to capture"
        )
    return table


def run_failed_refresh_drill(
    messages: DataFrame, failure_from: datetime, root: str
) -> DataFrame:
    """Three refreshes, and what a reader finds in each task's table after each of them.

    The first gets the messages before ``failure_from``. The second gets the rest, and its Silver task fails at
    every attempt. The third gets nothing new and has to catch up.
    """
    spark = messages.sparkSession
    hub = FolderHub(spark, f"{root}/hub")
    lakehouse = Lakehouse(spark, root)
    is_early = f"eh_enqueued_time < {timestamp_literal(failure_from)}"

    def failing_merge() -> None:
        broken = Lakehouse(spark, root)
        broken.silver.before_commit = crash
        broken.merge_silver()
        raise InducedFailure("failed although there was nothing to commit")

    def observed_run(
        run_no: int, **replaced_tasks: Callable[[], None]
    ) -> list[DataFrame]:
        states = lakehouse.workflow.run(lakehouse.tasks(hub.stream) | replaced_tasks)
        tables = {
            BRONZE_TASK: lakehouse.raw.read(),
            SILVER_TASK: lakehouse.silver.read(),
            GOLD_TASK: lakehouse.gold.table(FACT_TABLE),
        }
        return [
            compute_table_totals(rows).selectExpr(
                f"{run_no} AS run_no",
                f"'{task}' AS task_name",
                f"'{states[task]}' AS result_state",
                "row_count",
                "delay_minutes",
            )
            for task, rows in tables.items()
        ]

    hub.deliver(messages.where(is_early))
    findings = observed_run(1)
    hub.deliver(messages.where(f"NOT {is_early}"))
    findings += observed_run(2, **{SILVER_TASK: failing_merge})
    findings += observed_run(3)
    return reduce(DataFrame.unionByName, findings)


def _have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    signed = left.selectExpr("*", "1 AS sign").unionByName(
        right.selectExpr("*", "-1 AS sign")
    )
    return (
        signed.groupBy(*left.columns)
        .agg(*aliased_columns(balance="sum(sign)"))
        .where("balance != 0")
        .isEmpty()
    )
