"""Event producer: serialize CSV exports as JSON events and publish them to the hub."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from skystrata.functions.csv_cells import (
    event_size_upper_bound,
    event_json,
    json_cells,
    member_names,
)
from skystrata.functions.sql import aliased_columns
from skystrata.operators.columns import with_non_inlined_column
from skystrata.operators.joins import Lookup
from skystrata.operators.ordered import (
    OrderedGroups,
    forward_fill,
    lag_non_null,
    running_sum,
)
from skystrata.runtime.scratch import materialize, materialize_with_metrics
from skystrata.runtime.session import run_concurrently
from skystrata.schema import BIGINT, TEXT, build_schema
from skystrata.sources.hub import Hub
from skystrata.tables.append import AppendTable

MAX_EVENT_BYTES = 1_048_576
REJECT_SCHEMA = build_schema(
    file_id=BIGINT, file_path=TEXT, row_num=BIGINT, reason=TEXT
)

_BLOCK_KEY = ("file_id", "block")
_RECORDS_PER_TASK = 1_000_000
_EVENT_BYTES = "octet_length(payload)"


@dataclass(frozen=True)
class PublishReport:
    """Counts of published and failed records; ``rejected`` holds the rows written to the rejects table."""

    published: int
    failed: int
    rejected: DataFrame | None = field(default=None, compare=False, repr=False)


class Exports:
    """CSV export records, built from rows of ``file_id``, ``line_no``, ``line_text`` and optionally ``file_path``.

    A file's first line is its header, and each later non-empty line is a record. Records are numbered in blocks of
    consecutive lines, so a file of any size can be split across tasks.
    """

    def __init__(self, lines: DataFrame, lines_per_block: int = 32_768):
        file_path_expr = (
            "file_path" if "file_path" in lines.columns else "string(NULL) AS file_path"
        )
        lines = lines.selectExpr(
            "file_id",
            file_path_expr,
            f"line_no DIV {lines_per_block} AS block",
            "line_no",
            "line_text",
        )
        self._lines = lines.drop("file_path")
        self._blocks, metrics = materialize_with_metrics(
            _build_block_index(lines), records="coalesce(sum(records), 0)"
        )
        self._encoded: DataFrame | None = None
        self.record_count: int = metrics["records"]

    def encode_once(self) -> None:
        """Materialize the events in scratch storage to avoid re-encoding exports that are sent several times."""
        self._encoded = materialize(self.events())

    def events(self) -> DataFrame:
        """Return one event per record, with ``file_id``, ``file_path``, ``row_num``, ``sequence`` and ``payload``.

        ``row_num`` is 2 for a file's first record. ``sequence`` numbers the records across all files, starting at 1.
        """
        return self._events_of(self._lines) if self._encoded is None else self._encoded

    def events_larger_than(self, max_bytes: int) -> DataFrame:
        """Return events larger than ``max_bytes``; blocks that cannot contain one are pruned before encoding."""
        if self._encoded is not None:
            return self._encoded.where(f"{_EVENT_BYTES} > {max_bytes}")
        upper_bound = event_size_upper_bound("longest_line_bytes", "header_bytes")
        candidate_blocks = Lookup(
            self._blocks.where(f"{upper_bound} > {max_bytes}").select(*_BLOCK_KEY),
            _BLOCK_KEY,
        )
        return self._events_of(candidate_blocks.join(self._lines, "semi")).where(
            f"{_EVENT_BYTES} > {max_bytes}"
        )

    def _events_of(self, lines: DataFrame) -> DataFrame:
        # Set the partition count explicitly: encoding is far more expensive than the input size suggests.
        num_partitions = max(
            lines.sparkSession.sparkContext.defaultParallelism,
            self.record_count // _RECORDS_PER_TASK,
        )
        # Number lines from the end of the block to avoid special-casing a header at its start.
        later_lines_expr = (
            "row_number() OVER (PARTITION BY file_id, block ORDER BY line_no DESC) - 1"
        )
        records = (
            lines.where("line_text != ''")
            .repartition(num_partitions, *_BLOCK_KEY)
            .selectExpr("*", f"{later_lines_expr} AS later_lines")
            .join(self._blocks.hint("merge"), list(_BLOCK_KEY))
            .where("line_no > header_line_no")
            .selectExpr("*", "last_sequence - later_lines AS sequence")
            .selectExpr("*", "sequence - records_before_file + 1 AS row_num")
        )
        parsed_records = with_non_inlined_column(
            records, "cells", json_cells("line_text")
        )
        events = with_non_inlined_column(
            parsed_records, "payload", event_json("names", "cells", "row_num")
        )
        return events.select("file_id", "file_path", "row_num", "sequence", "payload")


def publish(
    exports: Exports,
    hub: Hub,
    rejects: AppendTable,
    max_event_bytes: int = MAX_EVENT_BYTES,
) -> PublishReport:
    """Publish the records to the hub. Oversized events are written to ``rejects`` without blocking the rest."""
    reason_expr = f"format_string('event of %d bytes exceeds the limit of {max_event_bytes}', {_EVENT_BYTES})"
    oversized = exports.events_larger_than(max_event_bytes).selectExpr(
        "*", f"{reason_expr} AS reason"
    )
    valid_events = exports.events().where(f"{_EVENT_BYTES} <= {max_event_bytes}")
    rejected, _ = run_concurrently(
        rejects.spark, lambda: rejects.append(oversized), lambda: hub.send(valid_events)
    )
    failed_count = rejected.count()
    return PublishReport(exports.record_count - failed_count, failed_count, rejected)


def _build_block_index(lines: DataFrame) -> DataFrame:
    """Return one row per block, with its file's header and its position in the global record sequence."""
    blocks = lines.groupBy(*_BLOCK_KEY).agg(
        *aliased_columns(
            top="min(struct(line_no, line_text, file_path))",
            filled_lines="count_if(line_text != '')",
            longest_line_bytes="max(octet_length(line_text))",
        )
    )
    header_expr = (
        "struct(top.line_no, top.line_text, last_sequence - records AS records_before)"
    )
    indexed_blocks = (
        OrderedGroups.of_all(blocks, _BLOCK_KEY)
        .scan(previous_file_id=lag_non_null("file_id"))
        .with_columns(opens_file="file_id IS DISTINCT FROM previous_file_id")
        .with_columns(records="filled_lines - int(opens_file AND top.line_text != '')")
        .scan(last_sequence=running_sum("records"))
        .scan(header=forward_fill(f"if(opens_file, {header_expr}, NULL)"))
        .rows()
    )
    return with_non_inlined_column(
        indexed_blocks, "header_cells", json_cells("header.line_text")
    ).selectExpr(
        *_BLOCK_KEY,
        "top.file_path",
        "records",
        "last_sequence",
        "longest_line_bytes",
        "header.records_before AS records_before_file",
        "header.line_no AS header_line_no",
        "octet_length(header.line_text) AS header_bytes",
        f"{member_names('header_cells')} AS names",
    )
