"""Load CSV exports into a lakehouse and trace record-level lineage."""

from pyspark.sql import DataFrame

from skystrata.functions.numerals import cast_field
from skystrata.functions.sql import aliased_columns
from skystrata.operators.events import IS_USABLE
from skystrata.operators.joins import Lookup, null_safe_join
from skystrata.plans.bronze import ReconciliationError
from skystrata.plans.lakehouse import Lakehouse
from skystrata.plans.publish import REJECT_SCHEMA, Exports, publish
from skystrata.runtime.scratch import materialize
from skystrata.schema import MESSAGE_ID
from skystrata.sources.exports import read_export_lines
from skystrata.sources.hub import FolderHub
from skystrata.tables.append import AppendTable
from skystrata.tables.keyed import KeyedTable, KeyedVersion
from skystrata.tables.versioned import VersionedTable

_RECORD_KEY = ("file_id", "row_num")
_WINNER_COLUMNS = ("winner_file_id", "winner_row_num", "dep_delay_minutes")


def load_and_trace(
    folder: str, hub: FolderHub, lakehouse: Lakehouse, line_sep: str | None = None
) -> DataFrame:
    """Publish the exports in ``folder`` as the latest events, load them into Silver, and save and return the trace.

    Each record's ``fate`` is derived from the stored layers: 'rejected' (oversized), 'quarantined', 'unusable',
    'superseded' (by a later record for the same flight), 'updated' or 'inserted'. For the last three, the trace
    also identifies the flight's current record in Silver and its departure delay.

    Raises ``ReconciliationError`` unless every record is accounted for exactly once.
    """
    spark, silver = lakehouse.spark, lakehouse.silver
    exports = Exports(read_export_lines(spark, folder, line_sep))
    base_version = silver.version()
    rejects_table = AppendTable(spark, f"{lakehouse.root}/rejects", REJECT_SCHEMA)
    is_new = hub.skip_past(silver.read(base_version))
    rejected = publish(exports, hub, rejects_table).rejected.selectExpr(
        *_RECORD_KEY, "'rejected' AS fate"
    )
    lakehouse.ingest(hub.stream())
    lakehouse.merge_silver()

    published = hub.table.read().where(is_new).select(*MESSAGE_ID, *_RECORD_KEY)
    key_exprs = (
        f"{cast_field(field)} AS {field.silver}"
        for field in silver.fields
        if field.silver in silver.key
    )
    routed = lakehouse.router.read().where(is_new)
    ingested = routed.selectExpr(
        *MESSAGE_ID, *key_exprs, "routed_to", f"{IS_USABLE} AS usable"
    )
    outcome_expr = """CASE
        WHEN routed_to = 'quarantine' THEN 'quarantined'
        WHEN NOT usable THEN 'unusable'
        WHEN winner_file_id != file_id OR winner_row_num != row_num THEN 'superseded'
        ELSE change
    END AS fate"""
    upserted = Lookup(
        _find_upserted_flights(silver, base_version, published), silver.key
    )
    traced = upserted.join(
        ingested.join(published, list(MESSAGE_ID)),
        "left",
        condition="routed_to = 'valid' AND usable",
    )
    trace_table = VersionedTable(spark, f"{lakehouse.root}/trace")
    trace_table.replace(
        traced.selectExpr(*_RECORD_KEY, outcome_expr, *_WINNER_COLUMNS).unionByName(
            rejected, allowMissingColumns=True
        )
    )

    counts = (
        trace_table.read()
        .selectExpr("count(*)", "count(fate)", "count(DISTINCT file_id, row_num)")
        .first()
    )
    if set(counts) != {exports.record_count}:
        raise ReconciliationError(
            f"{exports.record_count} records were read, but the trace has {counts.asDict()}"
        )
    return trace_table.read()


def _find_upserted_flights(
    silver: KeyedTable, base_version: KeyedVersion, published: DataFrame
) -> DataFrame:
    """Return the flights upserted from ``published``, each with its source record and ``change`` type."""
    changes = silver.read_changes(base_version.number).join(published, list(MESSAGE_ID))
    source_columns = aliased_columns(winner_file_id="file_id", winner_row_num="row_num")
    upserted = materialize(
        changes.select(*silver.key, *source_columns, "dep_delay_minutes")
    )
    existing = silver.read_groups(upserted.select(silver.key), base_version).selectExpr(
        *silver.key, "true AS was_known"
    )
    change_expr = "if(was_known, 'updated', 'inserted') AS change"
    return null_safe_join(upserted, existing, silver.key, "left").selectExpr(
        *upserted.columns, change_expr
    )
