"""Exact text deduplication using an extendible hash index on shared storage."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    length,
    monotonically_increasing_id,
    posexplode,
    sha2,
    sort_array,
)

from tillhouse.llm.arrays import iter_text_chunks
from tillhouse.llm.documents import document_id, filter_documents, text_bytes
from tillhouse.llm.extendible import Directory, hash_key
from tillhouse.operators.joins import join_dimension
from tillhouse.storage.files import join_path, temporary_folder
from tillhouse.storage.parquet import replace_folder
from tillhouse.storage.scratch import TempWorkspace, materialize, get_shared_folder

BUCKET_BYTES = 16 << 20
_RECORD_BYTES = 64
_CHUNK_BYTES = 4 << 20
_ENTRY_SCHEMA = "text binary, doc_ids array<long>, keep_id long, group_size long"
_RECORD_SCHEMA = "bucket long, key long, text binary, keep_id long, group_size long, entries array<long>"


def find_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Run `TextIndex.build` with a temporary index and return its results."""
    spark = docs.sparkSession
    with temporary_folder(spark, get_shared_folder(spark)) as folder:
        return TextIndex(spark, folder).build(docs, bucket_bytes)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows of `docs` that `find_exact_duplicates` keeps, preserving all columns."""
    return filter_documents(docs, find_exact_duplicates(docs), by_text=True)


@dataclass(frozen=True)
class TextIndex:
    """Index of the distinct texts in a corpus, stored as `directory` and `buckets` under `folder`.

    `key_of` derives the hash key from a text's SHA-256. Keys are only used for lookup: collisions
    are resolved by chaining and comparing the text bytes.
    """

    spark: SparkSession
    folder: str
    key_of: Callable[[Column], Column] = hash_key

    def build(self, docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
        """Index `docs` and return the deduplication result for each row.

        Returns `doc_id`, `keep_id` (the largest id with that text), `group_size`, `kept` and
        `text_sha256`. Texts are compared byte for byte, with null treated as empty. Null ids sort
        lowest. Exactly one row per group is kept, even if duplicates also share an id. Other
        columns are ignored, and empty input produces empty output.

        Duplicates are pre-aggregated into one entry per batch and their id lists are left out of
        the bucket shuffle, which limits skew from very common texts. Each task streams through
        its buckets in key order and holds one collision chain at a time.
        """
        with TempWorkspace() as workspace:
            texts = docs.select(document_id(), text_bytes())
            entries = texts.mapInArrow(_deduplicate_batches, _ENTRY_SCHEMA).withColumns(
                {
                    "entry": monotonically_increasing_id(),
                    "text_sha256": sha2("text", 256),
                }
            )
            entries = entries.withColumns(
                {
                    "key": self.key_of(col("text_sha256")),
                    "load": length("text") + _RECORD_BYTES,
                }
            )
            entries = workspace.store("entries", entries, compression="zstd")

            key_loads = entries.select("key", "load").distinct()
            directory = Directory.grow(key_loads, bucket_bytes, self._path("directory"))
            partitioned_entries = (
                directory.route(
                    entries.select("key", "text", "keep_id", "group_size", "entry")
                )
                .repartition("bucket")
                .sortWithinPartitions("key")
            )
            records = partitioned_entries.mapInArrow(
                _merge_sorted_entries, _RECORD_SCHEMA
            )
            records = replace_folder(records, self._path("buckets"), compression="zstd")
            return materialize(_build_dedup_results(entries, records))

    def find(self, docs: DataFrame) -> DataFrame:
        """Look up each row's text and return its `doc_id`, `keep_id` and `group_size`.

        `group_size` is 0 for texts that are not in the index.
        """
        texts = docs.select(document_id(), text_bytes())
        directory = Directory.of(self.spark.read.parquet(self._path("directory")))
        routed = directory.route(
            texts.withColumn("key", self.key_of(sha2("text", 256)))
        )
        joined = join_dimension(
            routed, self.records().drop("entries"), ["bucket", "key", "text"]
        )
        return joined.select("doc_id", "keep_id", "group_size").fillna(
            {"group_size": 0}
        )

    def records(self) -> DataFrame:
        """Return one row per distinct text: `bucket`, `key`, `text`, `keep_id` and `group_size`."""
        return self.spark.read.parquet(self._path("buckets"))

    def _path(self, name: str) -> str:
        return join_path(self.folder, name)


@dataclass
class _Record:
    """Index record for a distinct text. The first item in `entries` contains the row to keep."""

    bucket: int
    key: int
    text: bytes
    keep_id: int | None = None
    group_size: int = 0
    entries: list[int] = field(default_factory=list)

    def absorb(self, entry: dict) -> None:
        self.group_size += entry["group_size"]
        self.entries.append(entry["entry"])
        candidate_id = entry["keep_id"]
        if candidate_id is not None and (
            self.keep_id is None or candidate_id > self.keep_id
        ):
            self.keep_id = candidate_id
            self.entries[0], self.entries[-1] = self.entries[-1], self.entries[0]


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch into one entry per distinct text."""
    for batch in batches:
        groups = pa.table(batch).group_by("text", use_threads=False)
        entries = groups.aggregate(
            [("doc_id", "list"), ("doc_id", "max"), ([], "count_all")]
        )
        yield from entries.rename_columns(
            ["text", "doc_ids", "keep_id", "group_size"]
        ).to_batches()


def _merge_sorted_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge entries into one record per distinct text. The input must be sorted by key."""
    chain: list[_Record] = []
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            completed_records = []
            for entry in batch[chunk].to_pylist():
                if chain and chain[0].key != entry["key"]:
                    completed_records += chain
                    chain = []
                record = next(
                    (existing for existing in chain if existing.text == entry["text"]),
                    None,
                )
                if record is None:
                    record = _Record(entry["bucket"], entry["key"], entry["text"])
                    chain.append(record)
                record.absorb(entry)
            yield _to_record_batch(completed_records)
    yield _to_record_batch(chain)


def _to_record_batch(records: list[_Record]) -> pa.RecordBatch:
    long_type = pa.int64()
    field_types = [
        long_type,
        long_type,
        pa.binary(),
        long_type,
        long_type,
        pa.list_(long_type),
    ]
    schema = pa.schema(zip(_Record.__annotations__, field_types))
    return pa.RecordBatch.from_pylist([vars(record) for record in records], schema)


def _build_dedup_results(entries: DataFrame, records: DataFrame) -> DataFrame:
    postings = records.select(
        "keep_id", "group_size", posexplode("entries").alias("at", "entry")
    )
    doc_ids_desc = sort_array("doc_ids", asc=False)
    members = (
        entries.select("entry", "text_sha256", "doc_ids")
        .join(postings, "entry")
        .select("*", posexplode(doc_ids_desc).alias("place", "doc_id"))
    )
    is_kept = (col("at") == 0) & (col("place") == 0)
    return members.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )
