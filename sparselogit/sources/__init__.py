"""Readers and writers: Parquet tables with declared schemas, CSV scan and sink,
and the line-level CSV parser for uploaded partner files."""
