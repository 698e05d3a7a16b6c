"""Readers and writers: Parquet tables, text, CSV, topic stand-ins, JDBC and changelogs."""
