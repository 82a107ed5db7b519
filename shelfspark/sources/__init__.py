"""Readers and writers: Parquet tables, landing JSON lines, CSV star export."""
