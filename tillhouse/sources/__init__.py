"""Ingestion of the shop's raw tables from source systems into Parquet."""
