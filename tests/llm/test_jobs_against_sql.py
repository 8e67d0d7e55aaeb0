import duckdb
import pytest

from nearlake.llm import queries, queries_sql, tables


@pytest.mark.parametrize(
    "job, sql",
    [
        (queries.top_inner_products, queries_sql.TOP_INNER_PRODUCTS),
        (queries.jaccard_components, queries_sql.JACCARD_COMPONENTS),
        (queries.archive_pages, queries_sql.ARCHIVED_PAGES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, corpus, job, sql):
    connection = duckdb.connect()
    for name in tables.SCHEMAS:
        connection.read_parquet(f"{corpus}/{name}.parquet").create_view(name)
    expected = connection.sql(sql)
    actual = job(spark, corpus)
    assert actual.columns == expected.columns
    assert sorted(map(tuple, actual.collect())) == sorted(expected.fetchall())
