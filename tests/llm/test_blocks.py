"""Tests for block partitioning of a corpus skewed by one duplicated row (same id and text)."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest

from tests.helpers import make_df, sort_rows, collect_sorted_rows
from tests.llm.corpus import documents, generate_text
from tillhouse.llm.blocks import DocumentBlocks
from tillhouse.llm.jaccard import JaccardJoin
from tillhouse.llm.repeats import remove_repeats

BLOCK_BYTES = 8000
COPIES = 300


@pytest.fixture(scope="module")
def rows():
    """Return unrelated documents plus many duplicates of the first text, all with id 1000."""
    rng = Random(1)
    unique_rows = [(n, generate_text(rng, 20)) for n in range(600)]
    return unique_rows + [(1000, unique_rows[0][1])] * COPIES


def test_heavily_duplicated_row_is_distributed_across_blocks(spark, rows):
    def select_assignments(block: pa.Table, messages: pa.Table) -> pa.Table:
        return block.select(["block", "doc_id", "text"])

    blocks = DocumentBlocks(documents(spark, rows), BLOCK_BYTES)
    empty_messages_df = make_df(spark, [], "block long")
    assignments = blocks.apply(
        empty_messages_df, select_assignments, "block long, doc_id long, text binary"
    ).toArrow()
    assert collect_sorted_rows(assignments, "doc_id", "text") == sort_rows(
        (n, text.encode()) for n, text in rows
    )
    max_block_rows = max(
        assignments["block"].value_counts().field("counts").to_pylist()
    )
    assert max_block_rows < 2 * len(rows) / blocks.count


def test_every_duplicate_row_appears_in_output(spark, rows):
    docs = documents(spark, rows)
    cleaned_df = remove_repeats(docs, block_bytes=BLOCK_BYTES)
    expected = sort_rows((n, text.encode() if n < 1000 else b"") for n, text in rows)
    assert collect_sorted_rows(cleaned_df, "doc_id", "kept") == expected
    components_df = JaccardJoin(block_bytes=BLOCK_BYTES).components(docs)
    assert collect_sorted_rows(components_df, "doc_id", "component_id") == sort_rows(
        (n, n % 1000) for n, _ in rows
    )
