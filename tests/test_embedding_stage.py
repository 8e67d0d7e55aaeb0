"""Tests that a build trains its index directly on the embedding stage output, without a copy."""

from dataclasses import replace

import pytest

from nearlake.errors import CheckFailed
from nearlake.layout import DOCUMENTS, INDEX_MANIFEST
from nearlake.operators.embedding import embed_documents
from nearlake.plans import indexing
from nearlake.plans.dataset import DatasetBuild
from nearlake.sources.index import open_index


@pytest.fixture(scope="module")
def build(table, encoder, tmp_path_factory):
    work_dir = str(tmp_path_factory.mktemp("work"))
    origin = {"repository": "dump", "revision": "1"}
    return DatasetBuild(table("articles"), encoder, work_dir, origin)


def test_build_indexes_embeddings_without_copying(build, folder, monkeypatch):
    documents_df = build.spark.read.parquet(build.documents.path(DOCUMENTS))
    expected = indexing.create_index(
        embed_documents(documents_df, build.encoder), folder, strict=True
    )
    monkeypatch.setattr(
        indexing, "staged", lambda _: pytest.fail("the vectors were copied")
    )
    actual = open_index(build.spark, build.index.path(INDEX_MANIFEST))
    assert sorted(actual.postings().collect()) == sorted(expected.postings().collect())


def test_build_rejects_zero_embeddings(build):
    zero_model = replace(build.encoder.model, weights=0 * build.encoder.model.weights)
    with pytest.raises(CheckFailed, match="unusable vectors.*zero"):
        replace(build, encoder=replace(build.encoder, model=zero_model)).publish(
            f"{build.work}/site"
        )
