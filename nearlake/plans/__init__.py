"""Multi-step pipelines that write and publish tables, indexes and datasets."""
