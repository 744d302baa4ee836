"""Tests for the extendible hash directory, and the text index and sharding built on it."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import md5, sha256
from random import Random

import pytest
from pyspark.sql.functions import shiftleft

from tests.helpers import assert_results_equal, make_df, sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    documents,
    get_executed_plan,
    generate_text,
    run_corpus_reference_query,
)
from tillhouse.llm.exact_dedup import (
    TextIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tillhouse.llm.extendible import KEY_BITS, Directory, hash_key
from tillhouse.llm.queries import exact_dedup, hash_shards
from tillhouse.llm.sharding import ID_BYTES, ShardedCorpus


def build_reference_buckets(loads, capacity):
    """Map each key to its bucket by inserting keys one at a time and splitting on overflow."""
    buckets = {1: []}

    def insert(key, load):
        bucket = key + (1 << KEY_BITS)
        while bucket not in buckets:
            bucket >>= 1
        entries = buckets[bucket]
        entries.append((key, load))
        if sum(size for _, size in entries) > capacity and len(dict(entries)) > 1:
            del buckets[bucket]
            buckets.update({2 * bucket: [], 2 * bucket + 1: []})
            for entry in entries:
                insert(*entry)

    for entry in loads:
        insert(*entry)
    return {key: bucket for bucket, entries in buckets.items() for key, _ in entries}


def test_directory_matches_sequential_inserts(spark, tmp_path):
    rng = Random(1)
    loads = [(rng.getrandbits(KEY_BITS), rng.randint(1, 30)) for _ in range(300)]
    loads += [(rng.getrandbits(KEY_BITS - 12), 60) for _ in range(8)] + [
        (7 << 50, 90)
    ] * 5
    loads_df = make_df(spark, loads, "key long, load long")
    directory = Directory.grow(loads_df, 200, str(tmp_path / "directory"))
    expected = build_reference_buckets(loads, 200)
    assert (
        dict(collect_sorted_rows(directory.route(loads_df), "key", "bucket"))
        == expected
    )
    assert directory.depth == max(expected.values()).bit_length() - 1
    assert Directory.of(directory.slots).depth == directory.depth


def test_oversized_key_does_not_inflate_slot_count(spark, tmp_path):
    rng = Random(4)
    loads = [(rng.getrandbits(KEY_BITS), 1) for _ in range(3000)]
    loads += [(loads[0][0] ^ (1 << 40), 2001)]
    loads_df = make_df(spark, loads, "key long, load long")
    directory = Directory.grow(loads_df, 2000, str(tmp_path / "directory"))
    assert dict(
        collect_sorted_rows(directory.route(loads_df), "key", "bucket")
    ) == build_reference_buckets(loads, 2000)
    assert directory.depth == 20
    assert directory.slots.count() <= 64


@pytest.fixture(scope="module")
def copies():
    """Return documents where a third share one text and some differ only in whitespace or case."""
    rng = Random(2)
    texts = [generate_text(rng, 10) for _ in range(80)]
    texts += ["a b", "a  b", "A b", "\u00e9", "e\u0301", "", None]
    rows = [
        (n, "the same" if n % 3 == 0 else rng.choice(texts)) for n in range(-20, 600)
    ]
    return [
        *rows,
        (700, "long " * 400_000),
        (701, "long " * 400_000),
        (702, "long " * 399_999),
    ]


def expected_duplicates(rows):
    ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        ids_by_digest[sha256((text or "").encode()).hexdigest()].append(doc_id)
    return sort_rows(
        (doc_id, max(ids), len(ids), doc_id == max(ids), digest)
        for digest, ids in ids_by_digest.items()
        for doc_id in ids
    )


def four_keys(digest):
    return shiftleft(hash_key(digest) % 4, KEY_BITS - 2)


@pytest.mark.parametrize("key_of", [hash_key, four_keys])
def test_finds_duplicates_despite_hash_collisions(
    spark, settings, tmp_path, copies, key_of
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    index = TextIndex(spark, str(tmp_path), key_of)
    assert collect_sorted_rows(
        index.build(documents(spark, copies), 1000)
    ) == expected_duplicates(copies)
    assert index.records().count() == len({text or "" for _, text in copies})

    new_docs = documents(
        spark, [(1, "the same"), (2, "the same "), (3, "long " * 400_000)]
    )
    assert collect_sorted_rows(index.find(new_docs)) == [
        (1, 597, 206),
        (2, None, 0),
        (3, 701, 2),
    ]


def test_keeps_one_row_per_text_with_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "a"),
        (None, "b"),
        (None, "b"),
        (2, "c"),
        (2, "d"),
    ]
    assert collect_sorted_rows(
        find_exact_duplicates(documents(spark, rows)), "doc_id", "keep_id", "kept"
    ) == [
        (1, 1, False),
        (1, 1, True),
        (2, 2, True),
        (2, 2, True),
        (None, 1, False),
        (None, None, False),
        (None, None, True),
    ]


def test_deduplication_preserves_all_columns(spark):
    docs = documents(
        spark, [(1, "a"), (2, "a"), (2, "a"), (3, None), (4, ""), (None, "b")]
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "kept") == [
        (2, "a", "extra"),
        (4, "", "extra"),
        (None, "b", "extra"),
    ]


def test_rows_with_same_id_are_deduplicated_by_text(spark):
    rows = [(2, "c"), (2, "d"), (3, "d"), (None, "c"), (None, "e"), (4, None), (4, "")]
    deduped_df = drop_exact_duplicates(documents(spark, rows)).fillna({"text": ""})
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (2, "c"),
        (3, "d"),
        (4, ""),
        (None, "e"),
    ]


def test_exact_dedup_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_results_equal(
        exact_dedup(spark, str(data_dir)),
        run_corpus_reference_query("exact_dedup", data_dir),
    )


def test_shards_respect_size_limit_and_preserve_all_rows(spark, tmp_path):
    rng = Random(3)
    rows = [(n, generate_text(rng, rng.randint(0, 30))) for n in range(300)]
    rows += [
        (300, None),
        (None, "no id"),
        (None, None),
        (5, "again"),
        (301, "größer " * 9000),
    ]
    docs = documents(spark, rows)
    corpus = ShardedCorpus(spark, str(tmp_path))
    corpus.write(docs, max_bytes=4000)
    assert_results_equal(corpus.read().select("document.*"), docs)

    def hash_doc_id(doc_id):
        return int(
            md5(b"" if doc_id is None else b"%d" % doc_id).hexdigest()[: KEY_BITS // 4],
            16,
        )

    loads = [
        (hash_doc_id(doc_id), len((text or "").encode()) + ID_BYTES)
        for doc_id, text in rows
    ]
    shard_by_key = build_reference_buckets(loads, 4000)
    shard_sizes = Counter()
    for key, load in loads:
        shard_sizes[shard_by_key[key]] += load
    assert dict(collect_sorted_rows(corpus.read(), "key", "shard")) == shard_by_key
    assert (
        dict(collect_sorted_rows(corpus.manifest(), "shard", "shard_bytes"))
        == shard_sizes
    )
    oversized_df = corpus.manifest().filter("oversized")
    assert collect_sorted_rows(oversized_df, "shard", "n_docs") == [
        (shard_by_key[hash_doc_id(301)], 1)
    ]
    assert collect_sorted_rows(corpus.fetch(5), "text") == sort_rows(
        [(rows[5][1],), ("again",)]
    )
    assert corpus.fetch(999).isEmpty()


def test_skewed_id_is_split_across_shards_within_size_limit(spark, tmp_path):
    rng = Random(5)
    hot_key_rows = [
        (7, generate_text(rng, 10) if n % 2 else "the very same row")
        for n in range(150)
    ]
    rows = (
        [(n, generate_text(rng, 10)) for n in range(10, 160)]
        + hot_key_rows
        + [(None, "no id " * 9)] * 150
    )
    docs = documents(spark, rows)
    corpus = ShardedCorpus(spark, str(tmp_path / "first"))
    corpus.write(docs, max_bytes=3000)
    assert_results_equal(corpus.read().select("document.*"), docs)
    shard_sizes = collect_sorted_rows(corpus.read().groupBy("shard").sum("n_bytes"))
    assert shard_sizes == collect_sorted_rows(corpus.manifest(), "shard", "shard_bytes")
    assert max(size for _, size in shard_sizes) <= 3000
    assert collect_sorted_rows(corpus.fetch(7), "doc_id", "text") == sort_rows(
        hot_key_rows
    )
    assert "dynamicpruningexpression(shard" in get_executed_plan(corpus.fetch(7))
    assert collect_sorted_rows(corpus.fetch(10), "doc_id", "text") == rows[:1]

    reversed_corpus = ShardedCorpus(spark, str(tmp_path / "again"))
    reversed_corpus.write(documents(spark, rows[::-1]), max_bytes=3000)
    assert_results_equal(
        *(
            stored.read().select("shard", "document.text")
            for stored in (corpus, reversed_corpus)
        )
    )


def test_hash_shards_returns_every_document(spark, data_root):
    shards_df = hash_shards(spark, str(data_root / "sf0.001"))
    docs = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    assert collect_sorted_rows(shards_df, "doc_id") == collect_sorted_rows(
        docs, "doc_id"
    )


def test_handles_empty_corpus(spark, tmp_path):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
    corpus = ShardedCorpus(spark, str(tmp_path))
    corpus.write(documents(spark, []))
    assert corpus.read().isEmpty() and corpus.manifest().isEmpty()
