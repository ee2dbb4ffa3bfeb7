"""Tokenization from a ``tokenizers`` file, with a cache so each distinct word is encoded once per executor process."""

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, chain, product
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from skystrata.llm.batches import sizes_to_offsets, rebatch_by_bytes
from skystrata.llm.words import WHITESPACE_TABLE, Words

# Token id columns are binary because trainers memory-map that format: ``np.frombuffer(ids, TOKEN_ID_DTYPE)``.
TOKEN_ID_DTYPE = np.dtype("<u4")

_DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
_BYTES_PER_LOOKUP = 3 * 1024**2
_CACHE_BYTES = 48 * 1024**2
_ID_LIST_TYPE = pa.list_(pa.uint32())
_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": _ID_LIST_TYPE})
_SEPARATOR = "~"
_WORDS_PER_CALL = 256
_PROBE_WORDS = ("One", "word,", "l'été", "42", _SEPARATOR, "(x)")
_PROBE_WHITESPACE = (" ", "  ", "\t", "\n", "\v", "\f", "\r\n")


class EncodedBatch(NamedTuple):
    """A batch of documents with their concatenated token ids and per-document token counts."""

    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer definition, by default from ``TOKENIZER_DIR``. Executors do not need a copy of the file."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER_FILE)
    ).read_text(encoding="utf-8")


def encode_documents(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int
) -> Iterator[EncodedBatch]:
    """Encode batches of ``doc_id`` and ``text`` without special tokens, and append ``end_id`` to each document."""
    encoder = _get_encoder(definition)
    for batch in rebatch_by_bytes(batches, _BYTES_PER_LOOKUP):
        ids, lengths = encoder.encode(batch["text"])
        yield EncodedBatch(
            batch["doc_id"], lengths + 1, np.insert(ids, lengths.cumsum(), end_id)
        )


def serialize_token_ids(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``ids`` into sequences of the given ``lengths`` and serialize each as a binary value."""
    offsets = (sizes_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(ids.astype(TOKEN_ID_DTYPE, copy=False)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


class _Encoder:
    """A tokenizer with a per-word cache. Whitespace-sensitive tokenizers bypass the cache and encode whole texts."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator_ids = self._ids(_SEPARATOR)
        self._by_word = len(self._separator_ids) == 1 and self._ignores_white_space()
        self._cache = _CACHE_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each."""
        if not self._by_word:
            ids = [
                np.array(self._ids(text), TOKEN_ID_DTYPE) for text in texts.to_pylist()
            ]
            return np.concatenate(ids), np.array(list(map(len, ids)))
        words = Words.of(texts, WHITESPACE_TABLE)
        ids = self._ids_of_words(words.vocabulary.cast(pa.string())).take(words.codes)
        return ids.flatten().to_numpy(), np.diff(
            ids.offsets.to_numpy()[words.bounds]
        ).astype(np.int64)

    def _ids_of_words(self, vocabulary: pa.Array) -> pa.ListArray:
        """Return each word's token ids. The cache grows in chunks and is only scanned, so it is never copied."""
        if self._cache.nbytes > _CACHE_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            self._cache = self._cache.slice(0, len(self._cache) // 2)
        vocab_indices = pc.index_in(self._cache["word"], vocabulary)
        cached_ids = self._cache["ids"].filter(vocab_indices.is_valid())
        hit_indices = vocab_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(vocabulary)), hit_indices)
        new_words = vocabulary.take(miss_indices)
        word_batches = batched(
            new_words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL
        )
        new_ids = pa.chunked_array(
            list(map(self._encode_words, word_batches)), _ID_LIST_TYPE
        ).combine_chunks()
        if len(miss_indices):
            self._cache = pa.concat_tables(
                [self._cache, pa.table([new_words, new_ids], schema=_CACHE_SCHEMA)]
            )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.append(hit_indices, miss_indices))
        )

    def _encode_words(self, words: tuple[str, ...]) -> pa.ListArray:
        """Encode the words in one separator-delimited call, at half the cost of one call per word.

        Falls back to per-word calls if a word contains the separator token.
        """
        ids = np.array(self._ids(f" {_SEPARATOR} ".join([*words, ""])), TOKEN_ID_DTYPE)
        ends = np.flatnonzero(ids == self._separator_ids)
        if len(ends) != len(words):
            return pa.array(map(self._ids, words), _ID_LIST_TYPE)
        offsets = np.append(0, ends - np.arange(len(ends))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, ends))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _ignores_white_space(self) -> bool:
        expected_ids = list(chain.from_iterable(map(self._ids, _PROBE_WORDS)))
        texts = (
            padding + delimiter.join(_PROBE_WORDS) + padding
            for delimiter, padding in product(_PROBE_WHITESPACE, ("", " \n"))
        )
        return all(self._ids(text) == expected_ids for text in texts)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Encoder(definition)
