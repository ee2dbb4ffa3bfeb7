"""Per-key state backed by Spark's native state store, with no Python in the data path."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skystrata.operators.newest import get_latest_per_key


def emit_latest_updates(
    stream_df: DataFrame, key_columns: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Emit a key's latest row when the key is new or the row is strictly greater by ``order``. Requires update mode.

    An update-mode aggregation emits every key in a micro-batch, changed or not. To suppress unchanged keys, each row
    is tagged with its batch timestamp, ties resolve to the earlier batch, and only rows from the current batch are
    emitted. Spark checkpoints that timestamp, so a replayed batch emits the same rows. There is no watermark, so no
    row is dropped for arriving late.
    """
    tiebreaker_expr = "-unix_micros(current_timestamp())"
    latest_df = get_latest_per_key(
        stream_df.selectExpr("*", f"{tiebreaker_expr} AS _stamp"),
        key_columns,
        [*order, "_stamp"],
    )
    return latest_df.where(f"_stamp = {tiebreaker_expr}").drop("_stamp")
