"""Tests for tokenizers, embedding models and model directories."""

import json
import sys
import tracemalloc
import unicodedata
import tracemalloc
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from nearlake import storage
from nearlake.errors import InvalidOptionError, CheckFailed, ArtifactMismatchError
from nearlake.functions.vectors import mean_pool
from nearlake.models.encoder import Encoder, OnnxModel, TokenTable
from nearlake.models.onnx_file import Node, serialize_token_model
from nearlake.models.tokenizer import TextTokenizer, word_piece_definition
from nearlake.operators import embedding
from nearlake.plans.manifests import record_model
from nearlake.plans.vectors import embed_with_transformer
from nearlake.sources.model_files import load_encoder
from tests.brute_force import assert_rows_equal, collect_rows, unit

VOCABULARY = [
    "[PAD]",
    "[UNK]",
    "[CLS]",
    "[SEP]",
    "cafe",
    "##s",
    "[MASK]",
    "a",
    "##a",
    ",",
]
EDGE_CASE_CHARACTERS = " \n\t\x1c\u0301\u200b"
TOKENIZER = TextTokenizer(word_piece_definition(VOCABULARY))
WEIGHTS = np.random.default_rng(0).normal(size=(len(VOCABULARY), 4)).astype(np.float32)


def test_word_piece_tokenization():
    texts = ["Cafés", "", "a,[MASK]cafex", "a" * 100, "a" * 101]
    expected = [[4, 5], [], [7, 9, 6, 1], [7] + [8] * 99, [1]]
    assert [TOKENIZER.ids(text).tolist() for text in texts] == expected


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*VOCABULARY, *EDGE_CASE_CHARACTERS])
        | st.characters(codec="utf-8")
    )
)
def test_word_cache_does_not_change_tokens(parts):
    expected = Tokenizer.from_str(TOKENIZER.definition).encode(
        "".join(parts), add_special_tokens=False
    )
    assert TOKENIZER.ids("".join(parts)).tolist() == expected.ids


def test_special_characters_are_tokenized_by_unicode_category(odd, encoder):
    categories = ("M", "P", "Z", "Cc", "Cf", "Sm", "Sk", "Sc", "Lu")
    all_chars = map(chr, range(sys.maxunicode + 1))
    special_chars = [
        c for c in all_chars if unicodedata.category(c).startswith(categories)
    ]
    texts = [
        f"bal{c}tusk {c}"
        for c in [*special_chars, "\ue000", "\ufffd", "\U0002b820", "\U00030000"]
    ]
    actual = encoder.tokenizer.batch_ids(texts)
    expected = (
        [odd.model.ids[token] for token in odd.model.all_tokens(text)] for text in texts
    )
    assert [
        ascii(t)
        for t, ids, expected_ids in zip(texts, actual, expected)
        if list(ids) != expected_ids
    ] == []


def test_long_texts_without_spaces_are_not_cached():
    tokenizer = TextTokenizer(TOKENIZER.definition)
    tracemalloc.start()
    for batch in range(8):
        tokenizer.batch_ids([f"{batch}{row}" + "漢" * 1600 for row in range(20)])
    retained_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert retained_bytes < 100_000


def test_added_token_containing_space_is_matched():
    hf_tokenizer = Tokenizer.from_str(TOKENIZER.definition)
    hf_tokenizer.add_tokens(["a cafe"])
    hf_tokenizer.enable_truncation(1)
    assert TextTokenizer(hf_tokenizer.to_str()).ids("a cafe ,").tolist() == [
        len(VOCABULARY),
        9,
    ]


def test_embeddings_are_identical_regardless_of_batching(table, encoder):
    documents_df = table("live_documents")
    batched_rows = collect_rows(
        embedding.embed_documents(documents_df, encoder).orderBy("doc_id")
    )
    unbatched_df = embedding.embed_documents(
        documents_df.repartition(3), encoder, batch_size=1
    )
    assert collect_rows(unbatched_df.orderBy("doc_id")) == batched_rows


def test_separate_and_fused_pooling_match_regardless_of_padding(table, encoder):
    tokens_df = embedding.tokenize(table("benchmark"), encoder, "text")
    fused_df = embedding.pool_token_states(
        embedding.pad_tokens(tokens_df, encoder), encoder
    )
    states_df = embedding.infer_token_states(
        embedding.pad_tokens(tokens_df, encoder, 50), encoder
    )
    pooled_df = states_df.select(
        "item_id", mean_pool("states", "attention_mask").alias("pooled")
    )
    assert_rows_equal(
        pooled_df, collect_rows(fused_df.select("item_id", "pooled")), "item_id", 1e-6
    )


def test_saved_model_produces_same_embeddings_on_onnx_runtime(table, encoder, folder):
    manifest = record_model(encoder, folder)
    loaded_encoder = load_encoder(f"{folder}/models/encoder", pinned=manifest)
    assert isinstance(loaded_encoder.model, OnnxModel)
    onnx_bytes = Path(folder, "models/encoder", manifest["onnx-file"]).read_bytes()
    assert storage.digest([onnx_bytes])["sha256"] == manifest["onnx-sha256"]

    expected = collect_rows(embedding.embed_documents(table("live_documents"), encoder))
    model_dir = f"{folder}/models/encoder"
    output_dir = f"{folder}/vectors"
    actual_df = embed_with_transformer(
        table("live_documents"), model_dir, output_dir, pinned=manifest
    )
    assert_rows_equal(actual_df, expected, "doc_id")


def test_loads_encoder_with_vocab_txt_and_three_input_model(folder):
    position_embeddings = (
        np.random.default_rng(1).normal(size=(257, 4)).astype(np.float32)
    )
    nodes = [
        Node("Add", ["input_ids", "token_type_ids"], "ids"),
        Node("Gather", ["weights", "ids"], "words"),
        Node("CumSum", ["attention_mask", "axis"], "places"),
        Node("Gather", ["positions", "places"], "placed"),
        Node("Mul", ["words", "placed"], "states"),
    ]
    constants = {
        "weights": WEIGHTS,
        "positions": position_embeddings,
        "axis": np.array(1),
    }
    inputs = ["attention_mask", "input_ids", "token_type_ids"]
    storage.write_bytes(
        f"{folder}/onnx/small.onnx", serialize_token_model(inputs, constants, nodes)
    )
    storage.write_bytes(f"{folder}/onnx/other.onnx", b"")
    storage.write_bytes(f"{folder}/vocab.txt", "\n".join([*VOCABULARY, ""]).encode())
    storage.write_json(f"{folder}/config.json", {"hidden_size": 4})

    with pytest.raises(InvalidOptionError, match="exactly one"):
        load_encoder(folder)
    vectors = load_encoder(folder, "onnx/small.onnx").encode(["Cafés", "a " * 300])
    for vector, ids in zip(vectors, [[2, 4, 5, 3], [2, *[7] * 254, 3]]):
        states = WEIGHTS[ids] * position_embeddings[1 : len(ids) + 1]
        assert np.allclose(vector, unit(states.mean(axis=0)), atol=1e-6)


def test_mismatched_model_or_tokenizer_is_rejected(table, encoder):
    negated_encoder = replace(
        encoder, model=replace(encoder.model, weights=-encoder.model.weights)
    )
    manifest = json.loads(json.dumps(encoder.manifest))
    mismatched_encoders = [
        negated_encoder,
        replace(encoder, tokenizer=TOKENIZER),
        replace(encoder, max_length=9),
    ]
    for mismatched_encoder in mismatched_encoders:
        with pytest.raises(ArtifactMismatchError):
            embedding.embed_queries(
                table("search_requests"), mismatched_encoder, manifest
            )
    with pytest.raises(ArtifactMismatchError, match="no model"):
        embedding.embed_queries(table("search_requests"), encoder, None)


@pytest.mark.parametrize(
    "weights, message", [(WEIGHTS * np.nan, "finite"), (WEIGHTS[:, :3], "dimension")]
)
def test_invalid_model_output_fails_job(table, weights, message):
    invalid_encoder = Encoder(
        TOKENIZER, TokenTable(np.arange(len(weights)), weights), dimension=4
    )
    with pytest.raises(PythonException, match=message):
        embedding.embed_documents(table("live_documents"), invalid_encoder).collect()


def test_strict_parity_check_raises_on_mismatch(table, encoder):
    probes_df = table("parity_probes")
    assert (
        embedding.check_parity(probes_df.filter("probe_id = 0"), encoder, strict=True)
        .first()
        .passed
    )
    with pytest.raises(CheckFailed, match="does not reproduce"):
        embedding.check_parity(probes_df, encoder, strict=True)


def test_encode_peak_memory_is_under_twice_output_size(encoder):
    texts = [f"{i % 10} " + "word " * 10 for i in range(4096)]
    tracemalloc.start()
    try:
        vectors = encoder.encode(texts, batch_size=16)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * vectors.nbytes
