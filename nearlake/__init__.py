"""Semantic search over Parquet tables, as Spark jobs."""
