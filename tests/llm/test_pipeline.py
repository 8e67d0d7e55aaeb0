import random
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from nearlake.llm import bpe, queries
from nearlake.runtime import materialize
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    prose,
    with_conflicting_columns,
)


def make_synthetic_documents():
    rng = random.Random(0)
    texts = [(prose(rng, 150, lang), lang) for lang in SYLLABLES for _ in range(20)]
    rows = [(n, text, lang, f"source{n % 3}") for n, (text, lang) in enumerate(texts)]
    rows += [rows[0], (100, rows[1][1] + " ka", "aa", None), (101, None, "aa", None)]
    rows += [(102, "", None, None), (103, "12 34", "bb", "source1")]
    rows += [(None, prose(rng, 50) + " jane [at] example [dot] org", None, None)]
    return [(*row, None) for row in rows]


def test_each_stage_transforms_edge_case_rows(spark):
    docs = with_conflicting_columns(
        spark.createDataFrame(make_synthetic_documents(), DOCUMENTS_SCHEMA)
    )
    columns, results = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, "unused"))
        results.append(docs.collect())
    language_filtered, deduplicated, redacted, mixed, encoded = results

    def count_ids(rows):
        return Counter(row["doc_id"] for row in rows)

    assert count_ids(language_filtered) == Counter([*range(60), 0, 100, None])
    assert count_ids(deduplicated) == count_ids(redacted) == Counter([*range(60), None])
    (changed_text,) = {row["text"] for row in redacted} - {
        row["text"] for row in deduplicated
    }
    assert changed_text.endswith(" [EMAIL]") and all(
        row["n_chars"] == len(row["text"]) for row in redacted
    )
    assert Counter(row["source"] for row in mixed) == {
        "source0": 40,
        "source1": 17,
        "source2": 33,
        None: 2,
    }
    expected = bpe.load_vocabulary(queries.VOCABULARY).encode(
        pa.array(row["text"] for row in mixed)
    )
    assert sorted(row["token_ids"] for row in encoded) == sorted(expected.to_pylist())


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", {3: 2}),
        ("jaccard_join", {None: 2, 1: 1, 2: 1, 3: 1}),
        ("pii", {None: 2, 1: 1, 2: 1, 3: 2}),
        ("mix_sources", {None: 2, 1: 1, 2: 1, 3: 2}),
        ("bpe_encode", {None: 2, 1: 1, 2: 1, 3: 2}),
    ],
)
def test_stage_handles_raw_input_in_isolation(spark, name, kept):
    long_row = (3, prose(random.Random(0), 100_000), "aa", "source", -1)
    rows = [
        (None,) * 5,
        (None,) * 5,
        (1, "", "aa", "", 0),
        (2, " \n", None, None, 2),
        long_row,
        long_row,
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(1)
    )
    docs = materialize(
        docs.selectExpr("map('a', 1) AS `meta.data`", "*", "1 AS token_ids")
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "unused").collect()
    assert Counter(row["doc_id"] for row in result) == kept
    assert all(
        row["meta.data"] == {"a": 1} and row["size"] == "extra" for row in result
    )


def test_pipeline_handles_empty_corpus(spark, folder):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    result = corpus_pipeline.run(spark, folder)
    assert result.collect() == [] and "token_ids" in result.columns
