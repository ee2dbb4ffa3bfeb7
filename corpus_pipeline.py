"""Build packed training sequences from a raw corpus: ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.

Each stage consumes the output of the previous one. Results are written to shared storage and read back, so losing
an executor only recomputes part of one stage. Null text is treated as empty, extra columns pass through until the
packing stage, and an empty corpus produces no sequences.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from skystrata.llm import packing, simhash
from skystrata.llm.corpus import read_documents, read_table
from skystrata.llm.decontamination import Decontaminator
from skystrata.llm.pii import PiiTagger
from skystrata.llm.quality import QualityRanker
from skystrata.llm.queries import QUALITY_HOLDOUT
from skystrata.runtime.scratch import staged
from skystrata.runtime.session import session_builder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality ranker. Nothing is dropped unless the labels cover both classes."""
    labels = QUALITY_HOLDOUT.training_labels(
        read_table(spark, sf_dir, "labels"), "quality"
    )
    return QualityRanker.fit(docs, labels).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each SimHash cluster. Documents with no words form one cluster."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that share a word 10-gram with a benchmark item, or match a shorter item in full."""
    return Decontaminator(read_table(spark, sf_dir, "benchmark")).remove(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace each PII span with a placeholder for its type."""
    return PiiTagger.default().redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token IDs of each document chunk, with its assigned sequence and offset in that sequence."""
    return packing.pack(packing.chunk_documents(docs, end_id=0))


STAGES = [
    ("quality", keep_good_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a raw corpus into packed training sequences."
    )
    parser.add_argument(
        "corpus",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    packing.assemble_sequences(
        run(session_builder().getOrCreate(), args.corpus)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
