"""Predefined jobs that take ``(spark, data_dir)`` and run on a search service's tables."""
