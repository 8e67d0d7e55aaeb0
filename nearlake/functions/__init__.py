"""Column expressions: built-in Spark functions where possible, Arrow batches for vector math."""
