"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from skystrata.functions.sql import column_map
from skystrata.llm.tokenizing import read_tokenizer

# The operators' output and intermediate column names, used to test for name collisions.
CLASHING_NAMES = (
    "found _found fingerprint component_id node root stays n_rows ids docs length piece start score strength label "
    "spans edited words signatures rules trigram terms held_out predicted n_tokens quality toxic"
).split()

_SYLLABLES = "ba be di do fa gu ka ko lu mi ne po ri sa tu vo".split()
_STOP_WORDS = "the of and to in is that".split()


def make_prose(seed: int, num_words: int = 120) -> str:
    """Generate sentences of random pseudo-words mixed with stop words."""
    rng, sentences = random.Random(seed), []
    while num_words > 0:
        sentence_length = min(num_words, rng.randint(4, 14))
        sentence = (
            (
                rng.choice(_STOP_WORDS)
                if rng.random() < 0.3
                else "".join(rng.choices(_SYLLABLES, k=3))
            )
            for _ in range(sentence_length)
        )
        sentences.append(
            " ".join(sentence).capitalize() + rng.choice([". ", ". ", ".\n"])
        )
        num_words -= sentence_length
    return "".join(sentences).strip()


def make_low_quality_text(seed: int) -> str:
    """Generate all-caps text, a navigation menu or a single repeated word, depending on the seed."""
    words = make_prose(seed).replace(".", "").split()
    menu = " | ".join(word for word in words if len(word) > 4)
    return ("!! ".join(words).upper(), menu, f"{words[0]} " * 100)[seed % 3]


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Build rows covering null, empty, blank, very long, non-ASCII and duplicate texts, a duplicate row and a null ID."""
    texts = [
        None,
        "",
        " \t\n",
        "!!!",
        "one",
        "Two Words",
        "É😀 naïve ǅ é İ ΟΔΟΣ\0x\x1cy",
        "a" * 20_000,
    ]
    texts += [make_prose(7001, 30_000), make_prose(7002), make_prose(7002)]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        (-7, make_prose(7003)),
        (-7, make_prose(7003)),
        (2**62 + 1, "far away"),
        (None, "no id here"),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (ID, text) rows, with extra columns whose names collide with those operators use."""
    docs_df = table(spark, rows, doc_id=pa.int64(), text=pa.string()).repartition(
        partitions
    )
    return docs_df.withColumns(
        column_map(
            n_chars="bigint(length(text))", **dict.fromkeys(CLASHING_NAMES, "'extra'")
        )
    )


def make_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), label=pa.int32())


def reference_token_ids(
    texts: Iterable[str | None], end_id: int, tokenizer_json: str | None = None
) -> list[list[int]]:
    """Return the expected token IDs for each text, encoded without chunking and followed by ``end_id``."""
    tokenizer = Tokenizer.from_str(tokenizer_json or read_tokenizer())
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def table(
    spark: SparkSession, rows: Iterable[tuple], **columns: pa.DataType
) -> DataFrame:
    records = [dict(zip(columns, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(columns)))
