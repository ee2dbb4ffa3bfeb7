"""Null-safe joins with size-based broadcasting and salting for skewed keys."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from skystrata.functions.sql import hash_columns, comma_separated, aliased_columns
from skystrata.functions.times import utc_day_number
from skystrata.operators.skew import find_hot_keys
from skystrata.runtime.scratch import materialize_with_metrics
from skystrata.runtime.settings import BROADCAST_BYTES

_WIDE_KEY_COLUMNS = 4
_MAX_SALTS = 4_096
_STREAM_SALTS = 32
_ROW_OVERHEAD_BYTES = 32
_RANGE_BUCKETS = 512
# Bloom filter block size. Up to this many keys per block, the false positive rate stays within about 0.1%.
_BLOCK_WORDS, _BLOCK_KEYS = 8, 32


def estimate_row_bytes(columns: Iterable[StructField]) -> str:
    """Return a SQL expression estimating the in-memory size of these columns for one row."""
    return " + ".join(
        [f"{_ROW_OVERHEAD_BYTES}L", *map(_estimate_column_bytes, columns)]
    )


def estimate_total_bytes(columns: Iterable[StructField]) -> str:
    """Return a SQL aggregate that sums ``estimate_row_bytes`` over all rows."""
    return f"coalesce(sum({estimate_row_bytes(columns)}), 0)"


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if ``df`` is within the broadcast limit, and a sort-merge join otherwise."""
    return df.hint(
        "broadcast" if size_bytes <= BROADCAST_BYTES.value(df.sparkSession) else "merge"
    )


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    condition: str = "true",
) -> DataFrame:
    """Join with null-safe equality on columns of the same name and type, keeping the left side's join keys."""
    if mismatched_cols := [
        name
        for name in on
        if left.schema[name].simpleString() != right.schema[name].simpleString()
    ]:
        raise TypeError(f"the two sides have different types for {mismatched_cols}")
    right_aliases = {name: f"_right_{name}" for name in on}
    key_condition = _null_safe_join_condition(on, list(right_aliases.values()))
    joined_df = left.join(
        right.withColumnsRenamed(right_aliases),
        expr(f"{key_condition} AND ({condition})"),
        how,
    )
    return joined_df.drop(*right_aliases.values())


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], key_count: int
) -> DataFrame:
    """Keep the rows that may match ``keys_df`` in a ``null_safe_join``, without shuffling ``df``.

    The keys are broadcast as a blocked Bloom filter of a few bytes per key: each sets one bit in every word of one
    block. The filter is capped at the broadcast limit, so excess keys add false positives but never false negatives.
    """
    max_blocks = BROADCAST_BYTES.value(df.sparkSession) // (
        _ROW_OVERHEAD_BYTES + 8 + 8 * _BLOCK_WORDS
    )
    num_blocks = 2 ** int(
        math.log2(max(min(2 * key_count // _BLOCK_KEYS, max_blocks), 1))
    )
    bit_masks = {
        f"_word_{n}": f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
        for n in range(_BLOCK_WORDS)
    }

    def with_hash_and_block(input_df: DataFrame) -> DataFrame:
        hashed_df = input_df.selectExpr("*", f"{hash_columns(on)} AS _hash")
        return hashed_df.selectExpr(
            "*", f"xxhash64(_hash) & {num_blocks - 1} AS _block"
        )

    word_aggs = aliased_columns(
        **{word: f"bit_or({mask})" for word, mask in bit_masks.items()}
    )
    bloom_df = (
        with_hash_and_block(keys_df)
        .repartition("_block")
        .groupBy("_block")
        .agg(*word_aggs)
    )
    all_bits_set = " AND ".join(
        f"({word} & {mask}) != 0" for word, mask in bit_masks.items()
    )
    return (
        with_hash_and_block(df)
        .join(broadcast(bloom_df), "_block")
        .where(all_bits_set)
        .select(*df.columns)
    )


class Lookup:
    """A lookup table for joins against large, possibly skewed DataFrames.

    The table is materialized once and its size estimated. If it is within the broadcast limit, it is broadcast to
    avoid shuffling the left side. Otherwise, the left side's hot keys are salted to spread them over many tasks.
    """

    def __init__(self, df: DataFrame, key: Sequence[str]):
        self.table, metrics = materialize_with_metrics(
            df, bytes=estimate_total_bytes(df.schema)
        )
        self._key = key
        self._fits = metrics["bytes"] <= BROADCAST_BYTES.value(df.sparkSession)

    def join(
        self,
        df: DataFrame,
        how: str = "inner",
        on: Sequence[str] | None = None,
        condition: str = "true",
    ) -> DataFrame:
        """Join with a batch or streaming ``df`` as the left side; ``on`` names the join keys in ``df``."""
        on = on or self._key
        lookup_df = self.table.withColumnsRenamed(dict(zip(self._key, on)))
        if self._fits:
            return null_safe_join(df, broadcast(lookup_df), on, how, condition)
        num_salts = _salts_per_key(df, on)
        salted_df = df.selectExpr("*", f"spark_partition_id() % {num_salts} AS _salt")
        replicated_df = lookup_df.selectExpr(
            "*", f"explode(sequence(0, {num_salts} - 1)) AS _salt"
        )
        return null_safe_join(
            salted_df, replicated_df.hint("merge"), [*on, "_salt"], how, condition
        ).drop("_salt")


def range_join(
    df: DataFrame, time_col: str, spans_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each row to the spans with ``span_start <= time_col < span_end``; a null bound means unbounded.

    Spans are exploded into daily buckets, which turns the range join into an equi-join. Days are taken modulo a
    fixed number of buckets, which caps the cost of an unbounded or very long span.
    """
    first_day = utc_day_number("span_start")
    last_day = utc_day_number("span_end")
    max_day_offset = (
        f"greatest(least({last_day} - {first_day}, {_RANGE_BUCKETS - 1}), 0)"
    )
    daily_spans_df = spans_df.selectExpr(
        "*", f"explode(sequence(0, {max_day_offset})) AS _day"
    ).selectExpr(
        *spans_df.columns,
        f"pmod(coalesce({first_day}, 0) + _day, {_RANGE_BUCKETS}) AS _bucket",
    )
    bucketed_df = df.selectExpr(
        "*", f"pmod({utc_day_number(time_col)}, {_RANGE_BUCKETS}) AS _bucket"
    )
    in_range = f"(span_start IS NULL OR span_start <= {time_col}) AND (span_end IS NULL OR {time_col} < span_end)"
    joined_df = Lookup(daily_spans_df, ["_bucket"]).join(
        bucketed_df, how, condition=in_range
    )
    return joined_df.drop("_bucket", "span_start", "span_end")


def _null_safe_join_condition(
    left_keys: Sequence[str], right_keys: Sequence[str]
) -> str:
    """Build a null-safe equality condition on the join keys.

    For a wide key, Spark partitions, sorts and looks up by its hash only. The values are still compared exactly,
    using BETWEEN so that Spark does not treat the comparison as another equi-join key.
    """
    if len(left_keys) < _WIDE_KEY_COLUMNS:
        return " AND ".join(
            f"{left} <=> {right}" for left, right in zip(left_keys, right_keys)
        )
    left = f"struct({comma_separated(left_keys)})"
    right = f"struct({comma_separated(right_keys)})"
    return f"{hash_columns(left_keys)} = {hash_columns(right_keys)} AND {left} BETWEEN {right} AND {right}"


def _salts_per_key(df: DataFrame, key: Sequence[str]) -> str:
    """Return a SQL expression for a key's salt count. Streams cannot be sampled, so all their keys are salted."""
    if df.isStreaming:
        return str(_STREAM_SALTS)
    hot_keys = find_hot_keys(df, key)
    num_salts = min(math.ceil(max(hot_keys.tasks.values(), default=1)), _MAX_SALTS)
    return f"if({hot_keys.include(key)}, {num_salts}, 1)"


def _estimate_column_bytes(column: StructField) -> str:
    if isinstance(column.dataType, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({column.name}), 0)"
    if isinstance(column.dataType, AtomicType):
        return "8"
    return f"16 + coalesce(octet_length(to_json({column.name})), 0)"
