"""Readers and writers: Parquet tables, price and quote files, reports and upserted tables."""
