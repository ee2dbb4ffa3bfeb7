"""Pack documents into fixed-length training sequences, splitting only documents that exceed that length.

The solver only sees the histogram of chunk lengths. Its solution allocates slots for each length, and each chunk
is assigned to a slot by its rank among the chunks of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skystrata.functions.sql import column_map, aliased_columns
from skystrata.llm import configuration_lp
from skystrata.llm.batches import (
    expand_ranges,
    select_id_and_text,
    map_arrow_partitions,
)
from skystrata.llm.tokenizing import (
    encode_documents,
    serialize_token_ids,
    read_tokenizer,
)
from skystrata.operators.joins import Lookup
from skystrata.runtime.scratch import staged

SEQUENCE_TOKENS = 2048

# Salt the ranking window to avoid skew, since a third of all chunks may have the same length.
_NUM_SALTS = 4096
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def chunk_documents(
    docs: DataFrame,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into chunks of ``sequence_tokens`` tokens.

    Only a document's last chunk may be shorter. Each chunk has a ``doc_id``, an index ``piece``, a ``start`` offset in
    the document, a ``length`` and its ``ids`` as ``TOKEN_ID_DTYPE`` bytes. Null or empty text yields a single one-token
    chunk. All rows are processed, including duplicates and rows with a null id. Other columns are ignored, and empty
    input yields no chunks.
    """
    tokenizer_definition = read_tokenizer(tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for doc_ids, doc_lengths, token_ids in encode_documents(
            batches, tokenizer_definition, end_id
        ):
            doc_indices, chunk_indices = expand_ranges(
                np.zeros_like(doc_lengths), -(-doc_lengths // sequence_tokens)
            )
            starts = chunk_indices * sequence_tokens
            lengths = np.minimum(doc_lengths[doc_indices] - starts, sequence_tokens)
            yield doc_ids.take(
                doc_indices
            ), chunk_indices, starts, lengths, serialize_token_ids(token_ids, lengths)

    return map_arrow_partitions(select_id_and_text(docs), chunk_batches, _PIECE_SCHEMA)


def pack(chunks: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` based on its ``length``; sequences are contiguous from 0.

    Existing columns with those two names are replaced, and all others pass through. Duplicate rows each get their own
    slot. The result depends only on the input rows, so task retries produce the same assignment. Raises ``ValueError``
    if a length is not between 1 and ``sequence_tokens``.
    """
    staged_df = staged(
        chunks.drop("sequence_id", "offset").selectExpr(
            "struct(*) AS piece", "xxhash64(*) AS row_hash"
        )
    )
    salted_df = staged_df.selectExpr(
        "*", "bigint(piece.length) AS length", f"pmod(row_hash, {_NUM_SALTS}) AS salt"
    )
    length_or_zero = aliased_columns(
        length=f"if(length BETWEEN 1 AND {sequence_tokens}, length, 0)"
    )
    histogram = dict(
        sorted(map(tuple, salted_df.groupBy(*length_or_zero).count().collect()))
    )
    if 0 in histogram:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {sequence_tokens}"
        )
    patterns = configuration_lp.round_packing(
        configuration_lp.solve_packing_lp(histogram, sequence_tokens),
        histogram,
        sequence_tokens,
    )

    slots = Lookup(
        chunks.sparkSession.createDataFrame(_build_slot_table(patterns)), ["length"]
    )
    assigned_df = slots.join(
        _with_rank(salted_df), condition="first_rank <= rank AND rank < end_rank"
    )
    position_cols = aliased_columns(
        sequence_id="first_sequence + (rank - first_rank) DIV per_sequence",
        offset="first_offset + (rank - first_rank) % per_sequence * length",
    )
    return assigned_df.select("piece.*", *position_cols)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus chunk ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_chunks = aliased_columns(
        pieces="sort_array(collect_list(struct(offset, doc_id, ids)))"
    )
    ids_expr = "aggregate(pieces.ids, binary(''), (joined, more) -> concat(joined, more)) AS ids"
    sequences = packed_df.groupBy("sequence_id").agg(*sorted_chunks)
    return sequences.selectExpr(
        "sequence_id", "pieces.doc_id AS doc_ids", "pieces.offset AS offsets", ids_expr
    )


def _with_rank(df: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` per length: the position within the salt plus the row count of all lower salts."""
    join_keys = ["length", "salt"]
    offset_expr = (
        "sum(count) OVER (PARTITION BY length ORDER BY salt) - count AS before"
    )
    salt_offsets = df.groupBy(join_keys).count().selectExpr(*join_keys, offset_expr)
    rank = column_map(
        rank="before + row_number() OVER (PARTITION BY length, salt ORDER BY row_hash) - 1"
    )
    # The window shuffles by the same key as the join, so a broadcast would save nothing.
    return df.join(salt_offsets.hint("merge"), join_keys).withColumns(rank)


def _build_slot_table(patterns: Mapping[configuration_lp.Pattern, int]) -> pa.Table:
    """Build one row per pattern and length, mapping a rank range to positions across all copies of the pattern."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, copies in patterns.items():
        offset = 0
        for length, count in Counter(pattern).items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * copies,
                    sequence_id,
                    count,
                    offset,
                )
            )
            next_rank[length] += count * copies
            offset += count * length
        sequence_id += copies
    return pa.table(
        dict(
            zip(
                _SLOT_COLUMNS,
                np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T,
            )
        )
    )
