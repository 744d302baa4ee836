"""Streaming jobs that update tables as raw Parquet files land.

Keyed state is held in Spark's RocksDB state store, so each batch looks up only its own keys and
appends only the changed keys to the output. Rows arrive up to months late and some timestamps are
off by years, so there is no watermark: no rows are dropped, and state grows unbounded on disk.
Changes are committed under their batch id, which makes replaying a batch idempotent.
"""
