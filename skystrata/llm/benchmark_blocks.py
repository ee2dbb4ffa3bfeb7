"""Benchmark n-gram windows, split into blocks that executors write to and load from shared storage."""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, floor, lit

from skystrata.functions.sql import aliased_columns
from skystrata.llm.batches import (
    TEXT_EXPR,
    expand_ranges,
    sizes_to_offsets,
    map_arrow_partitions,
)
from skystrata.llm.words import ALPHANUMERIC_TABLE, Words
from skystrata.runtime.scratch import materialize, scratch_folder

_ITEM_OVERHEAD_BYTES = 32
_BLOCK_SCHEMA = pa.schema({"block": pa.int64(), "windows": pa.binary()})


@dataclass(frozen=True)
class Windows:
    """Sliding windows over dictionary-encoded words.

    Window ``i`` spans ``lengths[i]`` codes starting at ``starts[i]``, and belongs to ``item_ids[items[i]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]

    @classmethod
    def of(
        cls, item_ids: list[str | None], texts: pa.Array, ngram_size: int
    ) -> "Windows":
        words = Words.of(texts, ALPHANUMERIC_TABLE)
        lengths = np.minimum(words.counts, ngram_size)
        item_indices, starts = expand_ranges(
            words.bounds[:-1], np.where(lengths, words.counts - lengths + 1, 0)
        )
        return cls(
            words.vocabulary,
            words.codes,
            starts,
            lengths[item_indices],
            item_indices,
            item_ids,
        )


@dataclass(frozen=True)
class Block:
    """Reference to a block file.

    ``path`` is a mounted path, or a ``SparkFiles`` name if ``fetched`` is set. A block with no path is empty.
    """

    path: str | None = None
    fetched: bool = False

    @classmethod
    def at(cls, spark: SparkSession, uri: str) -> "Block":
        """Create a block from a URI. Spark distributes remote files, as Python cannot read every Spark filesystem."""
        parsed_uri = urlsplit(uri)
        if parsed_uri.scheme == "file":
            return cls(unquote(parsed_uri.path))
        spark.sparkContext.addFile(uri)
        return cls(parsed_uri.path.rpartition("/")[2], fetched=True)

    @cached_property
    def windows(self) -> Windows:
        if self.path is None:
            return Windows.of([], pa.array([], pa.string()), 1)
        with pq.ParquetFile(
            SparkFiles.get(self.path) if self.fetched else self.path
        ) as file:
            return pickle.loads(
                file.read(["windows"], use_threads=False)["windows"][0].as_buffer()
            )


def write_blocks(
    benchmark_df: DataFrame, ngram_size: int, block_bytes: int
) -> list[Block]:
    """Write the benchmark's windows as blocks, always returning at least one block.

    Items are bucketed by starting byte offset into ranges of ``block_bytes``.
    """

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for block_id, items in zip(batch["block"].to_pylist(), batch["items"]):
                item_ids, texts = items.values.flatten()
                yield [block_id], [
                    pickle.dumps(Windows.of(item_ids.to_pylist(), texts, ngram_size))
                ]

    spark = benchmark_df.sparkSession
    by_block = _assign_blocks(benchmark_df, block_bytes).groupBy("block")
    blocks_df = map_arrow_partitions(
        by_block.agg(*aliased_columns(items="collect_list(struct(item_id, text))")),
        serialize_blocks,
        _BLOCK_SCHEMA,
    )
    output_dir = scratch_folder(spark)
    blocks_df.write.option("maxRecordsPerFile", 1).parquet(
        output_dir, compression="zstd"
    )
    block_files = (
        spark.read.schema(blocks_df.schema)
        .parquet(output_dir)
        .select("block", "_metadata.file_path")
        .collect()
    )
    return [Block.at(spark, uri) for _, uri in sorted(block_files)] or [Block()]


def _assign_blocks(benchmark_df: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each item a ``block`` from its cumulative byte offset across partitions, and repartition by block."""
    size_expr = f"octet_length(text) + {_ITEM_OVERHEAD_BYTES}L"
    texts_df = benchmark_df.select(
        *aliased_columns(item_id="make_valid_utf8(string(item_id))", text=TEXT_EXPR)
    ).where("text != ''")
    items_df = materialize(
        texts_df.select(
            "*",
            *aliased_columns(
                part="spark_partition_id()", place="monotonically_increasing_id()"
            ),
        )
    )
    partition_sizes = dict(
        items_df.groupBy("part")
        .agg(*aliased_columns(size=f"sum({size_expr})"))
        .collect()
    )
    partition_offsets = sizes_to_offsets(
        [
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0) + 1)
        ]
    ).tolist()
    item_offset = lit(partition_offsets)[col("part")] + expr(
        f"sum({size_expr}) OVER (PARTITION BY part ORDER BY place) - ({size_expr})"
    )
    assigned_df = items_df.select(
        "item_id", "text", floor(item_offset / block_bytes).alias("block")
    )
    num_partitions = min(
        partition_offsets[-1] // block_bytes + 1,
        benchmark_df.sparkSession.sparkContext.defaultParallelism,
    )
    return assigned_df.repartition(num_partitions, "block")
