"""Detect and remove benchmark contamination using one FM-index per training shard.

Each task splits its documents into shards, indexes each shard's words and searches the index for every benchmark
window, so the search needs no shuffle. Executors write the benchmark to shared storage in bounded-size blocks, and
tasks load one block per pass. Earlier passes persist only their hits, which are joined into the final pass; the
corpus is never copied.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A *window* is an n-gram of
``window_words`` words from a benchmark item, or the whole item if it is shorter. Items with no words never match.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline

from skystrata.functions.sql import aliased_columns
from skystrata.llm.batches import SLICE_BYTES, TEXT_EXPR, expand_ranges, apply_text_udf
from skystrata.llm.benchmark_blocks import Block, Windows, write_blocks
from skystrata.llm.editing import replace_spans, with_edited_text
from skystrata.llm.fm_index import FmIndex
from skystrata.llm.words import ALPHANUMERIC_TABLE, Words
from skystrata.operators.joins import Lookup
from skystrata.runtime.scratch import staged

# The marker is tokenized as a word, so the text on either side of a removed span cannot form a new match.
REMOVAL_MARKER = "[REMOVED]"

_SEPARATOR, _FIRST_WORD_SYMBOL = 1, 2
_DIGEST_EXPR = f"unhex(sha2({TEXT_EXPR}, 256))"
_SPAN_TYPE = pa.struct(
    {name: pa.int64() for name in ("first_word", "end_word", "start", "end")}
)
_FINDINGS_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "item_ids": pa.list_(pa.string()),
        "edited": pa.string(),
    }
)


@dataclass(frozen=True)
class Decontaminator:
    """Checks documents for overlap with ``benchmark``, which has ``item_id`` and ``text`` columns.

    Each index covers ``shard_bytes`` of documents, and each block holds the items that start within ``block_bytes``;
    both contain at least one complete text. These settings bound memory usage and do not affect results.
    """

    benchmark: DataFrame
    window_words: int = 10
    shard_bytes: int = SLICE_BYTES
    block_bytes: int = 8 * 1024**2

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``n_words``, ``n_hit`` (words in matching windows), ``spans`` and ``item_ids`` for each document.

        ``spans`` are the maximal runs of matched words, as end-exclusive word and code point offsets. ``item_ids`` are
        the distinct ids of the matched items, as sorted strings; an item with a null id matches but is not listed.

        Null or empty text has no words, and an oversized text gets its own shard. Every row is reported, including
        duplicates and rows with a null id. Other columns are ignored. Empty input produces no rows, and an empty
        benchmark produces no hits.
        """
        docs, findings = self._search(docs.select("doc_id", "text"))
        n_hit = "aggregate(found.spans, 0L, (total, span) -> total + span.end_word - span.first_word) AS n_hit"
        findings_df = docs.select("doc_id", findings.alias("found"))
        return findings_df.selectExpr(
            "doc_id", "found.n_words", n_hit, "found.spans", "found.item_ids"
        )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Replace each contaminated span with ``REMOVAL_MARKER``. Documents with no matches are returned unchanged."""
        search_df, findings = self._search(docs)
        return with_edited_text(search_df, findings["edited"]).drop(
            *search_df.columns[len(docs.columns) :]
        )

    def _search(self, docs: DataFrame) -> tuple[DataFrame, Column]:
        """Return ``docs`` joined with any hits from prior blocks, and a column on it with findings for all blocks."""
        *prior_blocks, last_block = write_blocks(
            self.benchmark, self.window_words, self.block_bytes
        )
        hits = [
            staged(_aggregate_hits_by_digest(docs, self._search_block(block)))
            for block in prior_blocks
        ]
        if not hits:
            return docs, self._search_block(last_block)
        hits_col = "_" * max(map(len, docs.columns)) + "found"
        return _join_hits(
            docs, reduce(DataFrame.union, hits), hits_col
        ), self._search_block(last_block, col(hits_col))

    def _search_block(self, block: Block, *prior_hits: Column) -> Column:
        def search_shard(
            texts: pa.Array, prior_findings: pa.StructArray | None = None
        ) -> tuple:
            return _findings(texts, block.windows, prior_findings)

        return apply_text_udf(
            self.benchmark.sparkSession,
            search_shard,
            _FINDINGS_SCHEMA,
            *prior_hits,
            slice_bytes=self.shard_bytes,
        )


def _aggregate_hits_by_digest(docs: DataFrame, findings: Column) -> DataFrame:
    """Return the ``spans`` and ``item_ids`` of texts with at least one match, deduplicated by text ``digest``."""
    hits = docs.select(
        *aliased_columns(digest=_DIGEST_EXPR), inline(array(findings))
    ).where("size(spans) > 0")
    return hits.select("digest", "spans", "item_ids").dropDuplicates(["digest"])


def _join_hits(docs: DataFrame, hits: DataFrame, name: str) -> DataFrame:
    """Aggregate ``hits`` by text digest and left-join them to ``docs`` as the struct column ``name``."""
    aggregations = aliased_columns(
        spans="flatten(collect_list(spans))", item_ids="flatten(collect_list(item_ids))"
    )
    hits_by_digest = Lookup(hits.groupBy("digest").agg(*aggregations), ["digest"])
    joined_df = hits_by_digest.join(
        docs.select(*aliased_columns(doc="struct(*)", digest=_DIGEST_EXPR)), "left"
    )
    hits_struct = "struct(coalesce(spans, array()) AS spans, coalesce(item_ids, array()) AS item_ids)"
    return joined_df.select("doc.*", expr(hits_struct).alias(name))


def _findings(
    texts: pa.Array, windows: Windows, prior_findings: pa.StructArray | None
) -> tuple:
    """Search one shard and merge its matches with ``prior_findings``."""
    words = Words.of(texts, ALPHANUMERIC_TABLE)
    first, end, item_ids = _find_window_matches(words, windows)
    if prior_findings is not None:
        spans = prior_findings.field("spans")
        text_offsets = np.repeat(words.bounds[:-1], spans.value_lengths().to_numpy())
        first = np.append(
            first, text_offsets + spans.flatten().field("first_word").to_numpy()
        )
        end = np.append(
            end, text_offsets + spans.flatten().field("end_word").to_numpy()
        )
        item_ids = [
            new.union(prior)
            for new, prior in zip(
                item_ids, prior_findings.field("item_ids").to_pylist()
            )
        ]
    spans = _merge_spans(words, first, end)
    edited_texts = [
        (
            replace_spans(
                text.as_py(),
                ((span["start"], span["end"], REMOVAL_MARKER) for span in hits),
            )
            if hits
            else None
        )
        for text, hits in zip(texts, spans.to_pylist())
    ]
    return words.counts, spans, [sorted(ids - {None}) for ids in item_ids], edited_texts


def _find_window_matches(
    words: Words, windows: Windows
) -> tuple[np.ndarray, np.ndarray, list[set]]:
    """Return the start and end word offsets of every window match, and the matched item ids for each text."""
    index = FmIndex(
        np.insert(words.codes + _FIRST_WORD_SYMBOL, words.bounds[1:], _SEPARATOR)
    )
    symbols = (
        pc.add(pc.index_in(windows.vocabulary, words.vocabulary), _FIRST_WORD_SYMBOL)
        .fill_null(-1)
        .to_numpy()
    )
    first_rows, end_rows = index.search(
        symbols[windows.codes], windows.starts, windows.lengths
    )
    matched_windows = np.flatnonzero(first_rows < end_rows)

    # Deduplicate matches so that a phrase shared by many items is located only once.
    matches = np.stack([first_rows, end_rows - first_rows, windows.lengths])[
        :, matched_windows
    ]
    (first_rows, counts, lengths), phrase_by_match = np.unique(
        matches, axis=1, return_inverse=True
    )
    phrase_ids, rows = expand_ranges(first_rows, counts)
    positions = index.locate(rows)
    text_ids = (
        np.searchsorted(words.bounds + np.arange(len(words.bounds)), positions, "right")
        - 1
    )

    items_by_phrase = [set() for _ in counts]
    items_by_text = [set() for _ in words.counts]
    for phrase_id, item_index in zip(
        phrase_by_match.tolist(), windows.items[matched_windows].tolist()
    ):
        items_by_phrase[phrase_id].add(windows.item_ids[item_index])
    for text_id, phrase_id in set(zip(text_ids.tolist(), phrase_ids.tolist())):
        items_by_text[text_id] |= items_by_phrase[phrase_id]
    return (
        positions - text_ids,
        positions - text_ids + lengths[phrase_ids],
        items_by_text,
    )


def _merge_spans(words: Words, first: np.ndarray, end: np.ndarray) -> pa.ListArray:
    """Merge overlapping or adjacent word ranges ``first:end`` into a list of spans for each text."""
    order = np.argsort(first)
    first = first[order]
    max_end = np.maximum.accumulate(end[order])
    text_ids = np.searchsorted(words.bounds, first, "right") - 1
    is_span_start = (first > np.roll(max_end, 1)) | (np.diff(text_ids, prepend=-1) > 0)
    first = first[is_span_start]
    end = max_end[np.roll(is_span_start, -1)]
    text_ids = text_ids[is_span_start]
    fields = [
        first - words.bounds[text_ids],
        end - words.bounds[text_ids],
        *words.character_spans(first, end),
    ]
    offsets = np.searchsorted(text_ids, np.arange(len(words.bounds))).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, type=_SPAN_TYPE)
    )
