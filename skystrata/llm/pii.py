"""Detect and redact PII with a semi-Markov conditional random field.

Email addresses, IPv4 addresses, card numbers and international phone numbers in standard formats are always
reported (``PATTERN_KINDS``). The model adds free-form and non-standard PII (``MODEL_KINDS``): obfuscated
addresses, local phone numbers, account numbers, national ids, dates of birth, names and street addresses.
"""

import warnings
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from skystrata.llm.batches import apply_text_udf, slice_by_total_size
from skystrata.llm.editing import replace_spans, with_edited_text
from skystrata.llm.pii_examples import (
    MODEL_KINDS,
    interleave_negative_examples,
    generate_synthetic_examples,
)
from skystrata.llm.pii_patterns import Span, find_pattern_spans
from skystrata.llm.pii_segments import MAX_ENTITY_TOKENS, Tokens
from skystrata.llm.semi_crf import Candidates, Entity, SemiCrf

_NUM_SYNTHETIC_EXAMPLES = 5000
# Batch size limits per training step; long texts result in smaller batches.
_STEP_TEXTS, _STEP_CHARACTERS = 32, 16_384
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_FINDINGS_SCHEMA = pa.schema({"spans": pa.list_(_SPAN_TYPE), "edited": pa.string()})


@dataclass(frozen=True)
class PiiTagger:
    """A PII tagger backed by a semi-CRF ``model`` whose labels map to the entity types in ``kinds``."""

    model: SemiCrf
    kinds: Sequence[str]

    @classmethod
    @cache
    def default(cls) -> "PiiTagger":
        """Return a tagger for ``MODEL_KINDS``, trained in a few seconds on synthetic examples."""
        return cls.from_examples(
            interleave_negative_examples(
                generate_synthetic_examples(_NUM_SYNTHETIC_EXAMPLES)
            ),
            MODEL_KINDS,
        )

    @classmethod
    def fit(
        cls, annotated_df: DataFrame, max_examples: int = 5000, epochs: int = 5
    ) -> "PiiTagger":
        """Train on at most ``max_examples`` rows with ``text`` and ``spans`` (kind, start, end) columns."""
        sample = (
            annotated_df.select("text", "spans")
            .dropna()
            .orderBy(xxhash64("text"))
            .limit(max_examples)
        )
        examples = [
            (text, [Span(*span) for span in spans]) for text, spans in sample.collect()
        ]
        return cls.from_examples(
            examples * epochs,
            sorted({span.kind for _, spans in examples for span in spans}),
        )

    @classmethod
    def from_examples(
        cls, examples: Iterable[tuple[str, list[Span]]], kinds: Sequence[str]
    ) -> "PiiTagger":
        """Train in one pass. Spans that split a token or exceed ``MAX_ENTITY_TOKENS`` are skipped with a warning."""
        examples = list(examples)
        sizes = [
            max(len(text), _STEP_CHARACTERS // _STEP_TEXTS) for text, _ in examples
        ]
        batches = (
            _label_candidates(examples[batch_slice], kinds)
            for batch_slice in slice_by_total_size(sizes, _STEP_CHARACTERS)
        )
        return cls(SemiCrf.fit(batches, len(kinds)), kinds)

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its PII ``spans``, ordered by start and then kind.

        Null or empty text has no spans, and long text is not truncated. All rows are returned, including duplicates
        and rows with a null id. Other columns are ignored, and empty input yields no rows.
        """
        return docs.select(
            "doc_id", self._findings(docs.sparkSession)["spans"].alias("spans")
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span with a placeholder such as ``[EMAIL]``. Documents without PII are unchanged."""
        return with_edited_text(docs, self._findings(docs.sparkSession)["edited"])

    def spans_of(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's regex matches, plus any predicted entities they do not fully cover."""
        entities = [[] for _ in texts]
        for text_index, span in self._entities(texts):
            entities[text_index].append(span)
        return [
            _merge_detections(find_pattern_spans(text), spans, len(text))
            for text, spans in zip(texts, entities)
        ]

    def _entities(self, texts: Sequence[str]) -> Iterator[tuple[int, Span]]:
        if texts:
            tokens = Tokens.of(texts)
            for start, end, label in self.model.decode_sparse(
                tokens.contenders(self.model)
            ):
                yield int(tokens.owners(start)), Span(
                    self.kinds[label - 1], *tokens.span(start, end)
                )

    def _findings(self, spark: SparkSession) -> Column:
        def detect_and_redact(texts: pa.Array) -> tuple[list, list]:
            spans = [[]] * len(texts)
            redacted = [None] * len(texts)
            text_list = texts.to_pylist()
            for i, (text, text_spans) in enumerate(
                zip(text_list, self.spans_of(text_list))
            ):
                if text_spans:
                    replacements = (
                        (start, end, f"[{kind.upper()}]")
                        for kind, start, end in text_spans
                    )
                    spans[i], redacted[i] = text_spans, replace_spans(
                        text, replacements
                    )
            return spans, redacted

        return apply_text_udf(spark, detect_and_redact, _FINDINGS_SCHEMA)


def _merge_detections(
    matches: list[Span], entities: list[Span], text_length: int
) -> list[Span]:
    covered = bytearray(text_length)
    for _, start, end in matches:
        covered[start:end] = b"\1" * (end - start)
    uncovered_entities = [
        span for span in entities if 0 in covered[span.start : span.end]
    ]
    return sorted(matches + uncovered_entities, key=lambda span: span.start)


def _label_candidates(
    batch: Sequence[tuple[str, list[Span]]], kinds: Sequence[str]
) -> tuple[Candidates, list[Entity]]:
    """Return the candidate segments and ground-truth entities for a batch of annotated texts."""
    tokens = Tokens.of([text for text, _ in batch])
    entities = []
    for text_index, (_, spans) in enumerate(batch):
        for kind, start, end in spans:
            if token_range := tokens.candidate_at(text_index, start, end):
                entities.append(Entity(text_index, *token_range, kinds.index(kind) + 1))
            else:
                warnings.warn(
                    f"skipped a {kind} span that is not 1 to {MAX_ENTITY_TOKENS} whole tokens",
                    stacklevel=2,
                )
    return tokens.candidates(), entities
