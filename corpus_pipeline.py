"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes a SparkSession, the previous stage's output and the input data directory. Every
stage except the last returns documents with the same columns as its input.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import queries
from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.jaccard import JaccardJoin
from tillhouse.llm.packing import assemble_sequences
from tillhouse.session import build_session
from tillhouse.storage.scratch import TempWorkspace, materialize

PAD_ID = 0


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels in `sf_dir` and drop the documents it flags."""
    return queries.train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each cluster."""
    return JaccardJoin().deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources by weight, sampling each document at most twice."""
    return queries.plan_source_mix(docs).draw(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into segments packed into 2048-token sequences."""
    return queries.tokenize_and_pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed segments with their ids.

    Each stage's output is written to shared storage and read back, so losing an executor only
    recomputes part of one stage. Each intermediate output is deleted once the next is stored.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    *document_stages, (_, final_stage) = STAGES
    with TempWorkspace() as workspace:
        for _, stage in document_stages:
            docs = workspace.store("documents", stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and write the packed sequences to a new Parquet directory."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output_dir", help="must not exist yet")
    args = parser.parse_args(argv)
    segments_df = run(build_session("corpus-pipeline"), args.data_dir)
    assemble_sequences(segments_df, PAD_ID).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
