"""Readers of landed data: Parquet tables, HTML pages, JSON responses, CSV and JDBC."""
