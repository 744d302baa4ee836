"""Entry points that run each operator, given a Spark session and a directory of input tables.

The tables are `<name>.parquet`: `documents` (doc_id, text, lang, source), `labels` (doc_id, toxic),
`pages` (page_id, url) and `embeddings` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.jaccard import JaccardJoin
from tillhouse.llm.language import LanguageModel
from tillhouse.llm.mixing import MixPlan, cyclic_weights
from tillhouse.llm.neighbours import VectorIndex
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.sharding import ShardedCorpus
from tillhouse.llm.tokens import Vocabulary
from tillhouse.llm.toxicity import THRESHOLD, ToxicityModel
from tillhouse.llm.url_filter import ALLOW, BLOCK, classify_urls, build_rules_df
from tillhouse.operators.joins import join_dimension
from tillhouse.storage.files import join_path
from tillhouse.storage.scratch import new_run_folder

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "word_bpe_49k.json"
BATCH_BYTES = "8m"
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`.

    Also sets the session's Arrow batch limit to `BATCH_BYTES` unless one is configured. Spark's
    default suits narrow rows, but with full texts it costs each task hundreds of megabytes off-heap.
    """
    spark.conf.set(
        _BATCH_BYTES_CONFIG_KEY, spark.conf.get(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    )
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes found in earlier documents and return per-document stats."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def hash_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to shards of bounded size and return each one's shard assignment."""
    corpus = ShardedCorpus(spark, output_dir or new_run_folder(spark, "shards"))
    corpus.write(read_table(spark, data_dir, "documents"))
    assignments = corpus.read().select("document.doc_id", "n_bytes", "shard")
    return join_dimension(assignments, corpus.manifest(), ["shard"])


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by `URL_RULES`, falling back to similarity to rule-matched URLs."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), build_rules_df(spark, URL_RULES)
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard threshold 0.8 on 5-word shingles)."""
    return JaccardJoin().components(read_table(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and count its language spans. Training holds out 25%."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (_assign_fold(4) == 2).alias("held_out")
    prediction = LanguageModel.fit(docs.filter(~held_out)).identify().alias("found")
    return docs.select("doc_id", held_out, prediction).select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        size("found.spans").alias("n_spans"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and count its toxic spans. Training holds out 20%."""
    docs = read_table(spark, data_dir, "documents")
    prediction = train_toxicity_model(spark, data_dir).judge().alias("found")
    return docs.select("doc_id", prediction).select(
        "doc_id",
        (_assign_fold(5) == 0).alias("held_out"),
        "found.score",
        (col("found.score") >= THRESHOLD).cast("int").alias("predicted"),
        size("found.spans").alias("n_spans"),
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2048-token sequences and return each chunk's metadata."""
    return tokenize_and_pack(read_table(spark, data_dir, "documents")).drop("ids")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).search(vectors.filter(col("vec_id") % 100 == 0))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that `plan_source_mix` samples from each document."""
    return plan_source_mix(read_table(spark, data_dir, "documents")).taken()


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in `data_dir`, excluding the 20% holdout."""
    labels = read_table(spark, data_dir, "labels").filter(_assign_fold(5) != 0)
    return ToxicityModel.fit(read_table(spark, data_dir, "documents"), labels)


def plan_source_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the words in `docs` by `SOURCE_WEIGHTS`, at most two epochs per source."""
    return MixPlan.plan(docs, cyclic_weights(SOURCE_WEIGHTS), share=1.5, max_repeats=2)


def tokenize_and_pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack `docs`, returning each chunk with its token ids and their checksum.

    Loads `VOCABULARY_FILE` from `tokenizer_dir`, which defaults to the TOKENIZER_DIR env variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    chunks = pack_documents(docs, Vocabulary(path, end_id=1, by_word=True))
    position_cols = ["doc_tokens", "sequence_id", "offset", "doc_offset"]
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select("doc_id", "start", "length", checksum, *position_cols, "ids")


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
