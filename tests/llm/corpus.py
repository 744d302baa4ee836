"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df
from tillhouse.expected_sql import build_expected_sql

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block shard key slot bucket load entry kept keep_id size rows score spans start length "
    "n_bytes document fingerprint leader label target taken ids host path rule verdict"
).split()


def generate_words(
    rng: Random, num_words: int, syllables: list[str] = SYLLABLES
) -> list[str]:
    """Generate random words of two to four syllables."""
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_text(rng: Random, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(generate_words(rng, num_words, syllables))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a dummy column for each name in `CONFLICTING_COLUMNS`."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a three-partition DataFrame of (doc_id, text, ...) rows plus conflicting columns."""
    schema = "doc_id long, text string" + (extra_schema and f", {extra_schema}")
    return add_conflicting_columns(make_df(spark, rows, schema).repartition(3))


def run_corpus_reference_query(query_name: str, data_dir: Path) -> pa.Table:
    """Run the named reference SQL query against the documents in `data_dir`."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return pa.table(connection.sql(build_expected_sql(query_name)))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
