"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import documents, generate_text
from tillhouse.llm.queries import read_table


def write_tables(spark, folder, rows, labels):
    documents(spark, rows, "source string").write.parquet(
        str(folder / "documents.parquet")
    )
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write a corpus of clean (IDs 0-99), toxic (100-129) and duplicate or empty (200+) texts."""
    rng = Random(1)
    texts = {n: generate_text(rng, 100) for n in range(100)}
    # Made-up words stand in for real insults.
    texts |= {
        n: f"{generate_text(rng, 30)} grunk {generate_text(rng, 30)} blort"
        for n in range(100, 130)
    }
    texts |= {
        200: texts[0],
        201: texts[1] + " more",
        202: texts[100],
        203: None,
        204: "",
    }
    rows = [(n, text, (None, "web", "books")[n % 3]) for n, text in texts.items()]
    labels = [(n, int(n >= 100)) for n in range(30, 125)]
    return write_tables(
        spark, tmp_path_factory.mktemp("corpus"), [*rows, rows[5]], labels
    )


def test_each_stage_processes_previous_stage_output(spark, data_dir, tmp_path):
    docs = source = read_table(spark, data_dir, "documents")
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == source.dtypes
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        id_counts[name] = Counter(
            doc_id for doc_id, in collect_sorted_rows(docs, "doc_id")
        )

    assert id_counts["toxicity"] == Counter([*range(100), 5, 200, 201, 203, 204])
    assert id_counts["exact_dedup"] == Counter([*range(1, 100), 200, 201, 204])
    assert id_counts["jaccard_join"] == Counter([*range(1, 100), 200, 204])
    assert id_counts["source_mix"].keys() < id_counts["jaccard_join"].keys()
    assert set(id_counts["source_mix"].values()) == {1, 2}
    assert (
        Counter(n for n, in collect_sorted_rows(docs.filter("start = 0"), "doc_id"))
        == id_counts["source_mix"]
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).isEmpty()
