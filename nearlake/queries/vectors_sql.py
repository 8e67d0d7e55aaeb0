"""Reference DuckDB SQL for the vector jobs, used to compute expected results in tests."""

_VALIDATION_STATUS = """
    CASE
        WHEN embedding IS NULL THEN 'missing'
        WHEN len(embedding) != 384 THEN 'wrong_dimension'
        WHEN list_count(embedding) != 384 THEN 'null_value'
        WHEN len(list_filter(embedding, lambda x: NOT isfinite(x))) > 0 THEN 'not_finite'
        WHEN len(list_filter(embedding, lambda x: x != 0)) = 0 THEN 'zero'
        ELSE 'usable'
    END"""

IS_VALID_VECTOR = f"({_VALIDATION_STATUS} = 'usable')"


def select_normalized(table: str, column: str) -> str:
    """Build a query over `table` that L2-normalizes `column` in double precision as ``v``."""
    return f"""
        SELECT * EXCLUDE (raw, norm), list_transform(raw, lambda x: x / norm) AS v
        FROM (
            SELECT * EXCLUDE ({column}), {column}::DOUBLE[] AS raw,
                sqrt(list_sum(list_transform({column}::DOUBLE[], lambda x: x * x))) AS norm
            FROM {table}
        )"""


def select_valid_normalized(table: str) -> str:
    return select_normalized(
        f"(SELECT * FROM {table} WHERE {IS_VALID_VECTOR})", "embedding"
    )


def with_quantization(normalized_sql: str) -> str:
    """Add ``lo``, ``scale``, ``code`` and ``decoded`` columns to a query of unit vectors."""
    return f"""
        SELECT *,
            unhex(array_to_string(list_transform(steps, lambda s: printf('%02x', s)), '')) AS code,
            list_transform(steps, lambda s: lo::DOUBLE + scale::DOUBLE * s) AS decoded
        FROM (
            SELECT *, lowest::FLOAT AS lo, step::FLOAT AS scale,
                list_transform(
                    v, lambda x: if(step = 0, 0, floor((x - lowest) / step + 0.5))::INT
                ) AS steps
            FROM (
                SELECT *, list_min(v) AS lowest, (list_max(v) - list_min(v)) / 255 AS step
                FROM ({normalized_sql})
            )
        )"""


QUANTIZED_VECTORS = with_quantization(select_valid_normalized("doc_vectors"))

VECTOR_VERDICTS = f"""
    SELECT edition, {_VALIDATION_STATUS} AS verdict, count(*) AS vectors, min(doc_id) AS first_doc_id
    FROM doc_vectors
    GROUP BY ALL"""

UNIT_VECTORS = f"""
    SELECT doc_id, norm,
        list_transform(embedding::DOUBLE[], lambda x: x / greatest(norm, 1e-12))::FLOAT[]
            AS embedding
    FROM (
        SELECT *, sqrt(list_sum(list_transform(embedding::DOUBLE[], lambda x: x * x))) AS norm
        FROM doc_vectors
        WHERE {_VALIDATION_STATUS} IN ('usable', 'zero')
    )"""

LVQ8_CODES = f"SELECT doc_id, lo, scale, code FROM ({QUANTIZED_VECTORS})"

LVQ8_ERRORS = f"""
    SELECT edition,
        count(*) AS vectors,
        avg(list_dot_product(errors, errors) / 384) AS mean_squared_error,
        max(list_max(errors)) AS max_abs_error,
        count(*) FILTER (scale = 0) AS constant_vectors
    FROM (
        SELECT *, list_transform(list_zip(decoded, v), lambda p: abs(p[1] - p[2])) AS errors
        FROM ({QUANTIZED_VECTORS})
    )
    GROUP BY ALL"""
