import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from nearlake.llm import language, ngrams, queries, toxicity, training
from nearlake.llm.tables import read_table
from tests.helpers import values
from tests.llm.corpora import (
    SYLLABLES,
    prose,
    make_text_df,
    with_conflicting_columns,
    words,
)

# Synthetic stand-ins for toxic terms.
INSULTS = ["blorg", "fwixle", "grundy"]


def features_by_row(presence):
    return [
        set(presence.features[presence.rows == row]) for row in range(presence.height)
    ]


def test_ngram_presence_counts_distinct_ngrams_per_text():
    texts = ["", "a", "Abab ab", "да", "abab"]
    presence = ngrams.ngram_presence(pa.array(texts), (1, 2, 3))
    padded = [f" {text.lower()} " for text in texts]
    ngram_sets = [
        {t[i : i + n] for n in (1, 2, 3) for i in range(len(t) - n + 1)} for t in padded
    ]
    assert presence.overlaps(presence).tolist() == [
        [len(a & b) for b in ngram_sets] for a in ngram_sets
    ]


@pytest.mark.parametrize("within_words", [False, True])
def test_ngram_presence_is_independent_of_window_size(monkeypatch, within_words):
    texts = pa.array([prose(random.Random(seed), seed * 9) for seed in range(6)])
    expected = features_by_row(ngrams.ngram_presence(texts, (2, 5), within_words))
    monkeypatch.setattr(ngrams, "WINDOW", 7)
    assert (
        features_by_row(ngrams.ngram_presence(texts, (2, 5), within_words)) == expected
    )


def test_sample_per_class_is_bounded_and_independent_of_partitioning(spark):
    labelled_df = spark.range(5000).select(
        "id", when(col("id") < 7, "a").otherwise("b").alias("label")
    )
    sizes = training.class_sizes(labelled_df)
    first, second = (
        training.sample_per_class(df, sizes, 50)
        for df in (labelled_df, labelled_df.repartition(3))
    )
    assert training.class_sizes(first) == {"a": 7, "b": 50}
    assert sorted(first.collect()) == sorted(second.collect())


def test_is_held_out_selects_one_fifth_of_keys_by_crc32(spark):
    expected = [zlib.crc32(str(key).encode()) % 5 == 0 for key in range(-5, 40)]
    assert (
        values(spark, training.held_out("id"), [(k,) for k in range(-5, 40)], "id long")
        == expected
    )


@pytest.fixture(scope="module")
def languages(spark):
    rng = random.Random(0)
    rows = [
        (prose(rng, rng.randint(3, 90), lang), lang)
        for lang in SYLLABLES
        for _ in range(40)
    ]
    rows += [
        (None, "aa"),
        ("", "zz"),
        ("12 34", "zz"),
        ("kaki", None),
        *[rows[0]] * 100,
    ]
    rows += [(prose(rng, 100_000, "bb"), "bb")]
    labelled_df = with_conflicting_columns(
        spark.createDataFrame(rows, "text string, lang string")
    )
    return language.fit_languages(labelled_df, landmarks=60)


def test_identifies_language_of_unseen_and_edge_case_texts(spark, languages):
    rng = random.Random(1)
    lang_by_text = {
        prose(rng, n, lang): lang for lang in SYLLABLES for n in (4, 30, 3000)
    }
    lang_by_text[prose(rng, 30, "cc").upper()] = lang_by_text[
        "1 " * 400_000 + prose(rng, 50, "cc")
    ] = "cc"
    texts = [*lang_by_text, None, "", " 12, 3 ", "漢字"]
    prediction = language.identify_language("text", languages)
    *actual, unseen_script = [
        row[0] for row in make_text_df(spark, texts).select(prediction).collect()
    ]
    assert [row["lang"] for row in actual] == [
        *lang_by_text.values(),
        "und",
        "und",
        "und",
    ]
    assert all(
        row["score"] > 0.8 if row["lang"] != "und" else row["score"] == 0
        for row in actual
    )
    assert unseen_script["lang"] in languages.languages and unseen_script["score"] < 0.5


def test_language_filter_keeps_rows_unchanged(spark, languages):
    docs = make_text_df(
        spark,
        ["kaki tomo", "kaki tomo", "дане вишо", None, "42", "漢字"],
        [1, 1, 2, 3, 4, 5],
    )
    assert language.keep_languages(docs, languages).collect() == docs.collect()[:3]
    assert (
        language.keep_languages(docs, languages, ["cc"]).collect()
        == docs.collect()[2:3]
    )
    assert language.keep_languages(docs.limit(0), languages).collect() == []


def test_single_language_model_rejects_other_scripts(spark):
    rng = random.Random(2)
    rows = [(prose(rng, rng.randint(3, 90)), "aa") for _ in range(40)]
    model = language.fit_languages(
        spark.createDataFrame(rows, "text string, lang string")
    )
    docs = make_text_df(spark, [prose(rng, 4), prose(rng, 500), prose(rng, 30, "cc")])
    assert language.keep_languages(docs, model).collect() == docs.collect()[:2]


def test_language_is_undetermined_with_empty_training_set(spark):
    model = language.fit_languages(
        spark.createDataFrame([], "text string, lang string")
    )
    prediction = language.identify_language("text", model)
    assert values(spark, prediction, [("word",)], "text string") == [("und", 0)]
    filtered_df = language.keep_languages(
        make_text_df(spark, ["word", "42", None]), model
    )
    assert [row["text"] for row in filtered_df.collect()] == ["word"]


def test_language_job_is_accurate_on_held_out_documents(spark, corpus):
    docs = read_table(spark, corpus, "documents")
    rows = queries.predict_languages(spark, corpus).join(docs, "doc_id").collect()
    assert len(rows) == docs.count() and all(0 <= row["score"] <= 1 for row in rows)
    assert (
        np.mean([row["lang_pred"] == row["lang"] for row in rows if row["held_out"]])
        >= 0.99
    )


def abuse(rng, count):
    tokens = words(rng, count) + rng.choices(INSULTS, k=2)
    return " ".join(rng.sample(tokens, len(tokens)))


def test_scores_toxicity_of_unseen_and_edge_case_texts(spark):
    rng = random.Random(2)
    texts = [
        (abuse if n % 5 == 0 else prose)(rng, rng.randint(5, 200)) for n in range(400)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(402)] + [
        (0, 1),
        (None, 1),
        (3, None),
        (999, 1),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(
        make_text_df(spark, [*texts, None, ""]), with_conflicting_columns(labels)
    )

    toxic = [abuse(rng, 3), "BLORG, grundy!", prose(rng, 200_000) + " fwixles blorg"]
    clean = [None, "", prose(rng, 8), prose(rng, 200_000), "漢字"]
    scored_df = make_text_df(spark, toxic + clean).select(
        toxicity.toxicity_score("text", model)
    )
    scores = [row[0] for row in scored_df.collect()]
    assert [score >= 0.5 for score in scores] == [True] * 3 + [False] * 5
    assert scores[3] == scores[4] > 0


@pytest.mark.parametrize("marks", [[], [(0, 0)], [(0, 1)]])
def test_toxicity_model_handles_empty_or_single_class_labels(spark, marks):
    docs = make_text_df(spark, ["some words"])
    model = toxicity.fit_toxicity(
        docs, spark.createDataFrame(marks, "doc_id bigint, toxic int")
    )
    score = toxicity.toxicity_score("text", model)
    assert (docs.select(score).first()[0] >= 0.5) == (marks == [(0, 1)])
    assert docs.limit(0).select(score).collect() == []


def test_toxicity_job_auc_and_accuracy_on_held_out_documents(spark, corpus):
    scored_df = queries.score_toxicity(spark, corpus).filter("held_out")
    rows = scored_df.join(read_table(spark, corpus, "labels"), "doc_id").collect()
    toxic, clean = (
        [row["score"] for row in rows if row["toxic"] == label] for label in (1, 0)
    )
    assert np.mean(np.sign(np.subtract.outer(toxic, clean))) / 2 + 0.5 > 0.8
    assert np.mean([row["predicted"] == row["toxic"] for row in rows]) > 0.93
