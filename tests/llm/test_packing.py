import random
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from skystrata.llm import configuration_lp, packing, queries
from skystrata.llm.corpus import read_table
from skystrata.llm.tokenizing import TOKEN_ID_DTYPE
from skystrata.runtime.settings import BROADCAST_BYTES
from tests.comparing import sort_rows, collect_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    reference_token_ids,
    make_prose,
    table,
)


def reference_chunks(rows, chunk_size):
    for (doc_id, _), token_ids in zip(
        rows, reference_token_ids((text for _, text in rows), end_id=0)
    ):
        for start in range(0, len(token_ids), chunk_size):
            chunk = np.array(token_ids[start : start + chunk_size], TOKEN_ID_DTYPE)
            yield doc_id, start // chunk_size, start, len(chunk), chunk.tobytes()


def validate_and_count_sequences(packed_df, capacity):
    """Assert that each sequence is contiguous from offset 0 and within capacity, then return the sequence count."""
    sequences = [
        list(chunks)
        for _, chunks in groupby(
            collect_rows(packed_df, "sequence_id", "offset", "length"), _first
        )
    ]
    for chunks in sequences:
        ends = [offset + length for _, offset, length in chunks]
        assert [offset for _, offset, _ in chunks] == [0, *ends[:-1]] and ends[
            -1
        ] <= capacity
    return len(sequences)


def _first(row):
    return row[0]


def count_bins(histogram, capacity):
    lp_solution = configuration_lp.solve_packing_lp(histogram, capacity)
    patterns = configuration_lp.round_packing(lp_solution, histogram, capacity)
    assert all(sum(pattern) <= capacity for pattern in patterns)
    assert (
        Counter(
            length for pattern, count in patterns.items() for length in pattern * count
        )
        == histogram
    )
    assert sum(patterns.values()) >= lp_solution.lower_bound - 1e-6
    return sum(patterns.values())


def test_lp_finds_optimum_that_best_fit_misses():
    histogram = {1030: 600, 520: 600, 515: 600, 500: 1200}
    assert sum(configuration_lp.pack_best_fit(histogram, 2048, {}).values()) == 1050
    assert count_bins(histogram, 2048) == 900


@pytest.mark.parametrize(
    "shortest, longest", [(1, 256), (50, 110), (80, 140), (129, 200), (1, 3)]
)
def test_rounding_stays_within_one_percent_of_lower_bound(shortest, longest):
    rng = random.Random(shortest)
    histogram = Counter(rng.randint(shortest, longest) for _ in range(20_000))
    assert (
        count_bins(histogram, 256)
        <= 1.01 * configuration_lp.solve_packing_lp(histogram, 256).lower_bound
    )


def test_pricing_continues_while_slowly_converging_lp_improves():
    rng = random.Random(1)
    histogram = Counter(rng.randint(400, 899) for _ in range(20_000))
    assert count_bins(histogram, 2048) <= 1.005 * sum(histogram.elements()) / 2048


def test_warns_when_solver_stops_with_optimality_gap():
    rng = random.Random(80)
    with pytest.warns(UserWarning, match="still open after 2 pricings"):
        configuration_lp.solve_packing_lp(
            Counter(rng.randint(80, 140) for _ in range(20_000)), 256, max_pricings=2
        )


def test_rounding_never_needs_more_bins_than_best_fit():
    histogram = {
        43: 10_000,
        29: 1000,
        28: 100,
        59: 1000,
        17: 10,
        25: 10_000,
        57: 10_000,
        26: 1000,
    }
    assert count_bins(histogram, 100) <= sum(
        configuration_lp.pack_best_fit(histogram, 100, {}).values()
    )
    suboptimal_solution = configuration_lp.FractionalPacking(
        {(50,): 4.0}, lower_bound=2
    )
    assert configuration_lp.round_packing(suboptimal_solution, {50: 4}, 100) == {
        (50, 50): 2
    }


def test_edge_case_rows_round_trip_through_sequences(spark):
    rows = [
        (seed, make_prose(seed, 5 + 3 * seed)) for seed in range(40)
    ] + make_edge_case_rows()
    packed_df = packing.pack(
        packing.chunk_documents(
            make_documents_df(spark, rows), end_id=0, sequence_tokens=128
        ),
        128,
    ).cache()
    assert collect_rows(packed_df.drop("sequence_id", "offset")) == sort_rows(
        reference_chunks(rows, 128)
    )
    sequences = dict(
        collect_rows(packing.assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert len(sequences) == validate_and_count_sequences(packed_df, 128)
    for sequence_id, offset, token_bytes in collect_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][offset * TOKEN_ID_DTYPE.itemsize :].startswith(
            token_bytes
        )


def test_packing_is_independent_of_partitioning_broadcast_and_column_names(
    spark, configure
):
    chunks_df = spark.range(3000).selectExpr(
        "id AS rank", "if(id % 3 = 0, 30, id % 100 + 1) AS length", "1 AS offset"
    )
    expected = collect_rows(packing.pack(chunks_df, 100))
    configure(BROADCAST_BYTES, 0)
    packed_df = packing.pack(chunks_df.repartition(5), 100)
    assert packed_df.columns == ["rank", "length", "sequence_id", "offset"]
    assert collect_rows(packed_df) == expected


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="no length between"):
        packing.pack(table(spark, [(5,), (length,)], length=pa.int64()))


def test_empty_input(spark):
    assert packing.pack(
        packing.chunk_documents(make_documents_df(spark, []), end_id=0)
    ).isEmpty()


def test_query_on_sample_corpus(spark, data_root):
    rows = collect_rows(
        read_table(spark, f"{data_root}/sf0.001", "documents"), "doc_id", "text"
    )
    expected = [
        (*metadata, zlib.crc32(token_bytes))
        for *metadata, token_bytes in reference_chunks(rows, 2048)
    ]
    packed_df = queries.packed_pieces(spark, f"{data_root}/sf0.001")
    assert collect_rows(packed_df.drop("sequence_id", "offset")) == expected
    assert (
        validate_and_count_sequences(packed_df, 2048)
        <= sum(row[3] for row in expected) / 2048 + 2
    )
