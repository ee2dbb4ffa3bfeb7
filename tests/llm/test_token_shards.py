import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skystrata.llm import tokenizing
from skystrata.llm.tokenizing import TOKEN_ID_DTYPE, encode_documents, read_tokenizer
from tests.comparing import sort_rows
from tests.llm.corpora import make_edge_case_rows, reference_token_ids, make_prose

ROWS = sort_rows(
    [(3 * seed, make_prose(seed)) for seed in range(40)] + make_edge_case_rows()
)


def expected_shard_rows(rows):
    encoded_docs = reference_token_ids((text for _, text in rows), end_id=1)
    offsets = accumulate(map(len, encoded_docs), initial=0)
    return [
        (row[0], offset, len(token_ids), np.array(token_ids, TOKEN_ID_DTYPE).tobytes())
        for row, offset, token_ids in zip(rows, offsets, encoded_docs)
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("tokens") / "shards"


@pytest.fixture(scope="module")
def all_ids():
    return np.concatenate(reference_token_ids((text for _, text in ROWS), end_id=1))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_matches_reference_tokenizer_on_cache_overflow(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 2000)
    monkeypatch.setattr(tokenizing, "_BYTES_PER_LOOKUP", 0)
    tokenizer_definition = read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/{name}")
    texts = [text or "" for _, text in ROWS] + [
        "a~b ~ ~~ c",
        "it's <|endoftext|>x ́ J̌ 'll b\x85c",
    ]
    batches = (pa.record_batch({"doc_id": [0], "text": [text]}) for text in texts)
    assert [
        encoded_batch.ids.tolist()
        for encoded_batch in encode_documents(batches, tokenizer_definition, 1)
    ] == reference_token_ids(texts, 1, tokenizer_definition)
