"""Load encoders from a model folder or a token table, and save them as a model folder."""

from collections.abc import Mapping
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from nearlake import storage
from nearlake.errors import InvalidOptionError, BroadcastTooLargeError
from nearlake.functions.batches import to_matrix
from nearlake.functions.vectors import DIMENSION
from nearlake.models.encoder import Encoder, OnnxModel, TokenTable
from nearlake.models.tokenizer import (
    SPECIAL_TOKENS,
    TextTokenizer,
    word_piece_definition,
)
from nearlake.runtime import collect_bounded

# Encoders are broadcast, so these size limits are enforced at load time.
MAX_VOCABULARY_SIZE = 300_000
MAX_MODEL_BYTES = 1 << 30


def encoder_from_table(tokens: DataFrame, **labels: Any) -> Encoder:
    """Build an encoder with BERT tokenization from ``token_id``, ``token`` and ``weights``."""
    vocabulary = tokens.select("token_id", "token", "weights")
    table = collect_bounded(vocabulary, MAX_VOCABULARY_SIZE, "the vocabulary").sort_by(
        "token_id"
    )
    token_ids = np.asarray(table["token_id"], np.int64)
    definition = word_piece_definition(table["token"].to_pylist(), current_unicode=True)
    weights = to_matrix(table["weights"]).astype(np.float32)
    return Encoder(
        TextTokenizer(definition, renumbering=token_ids),
        TokenTable(token_ids, weights),
        weights.shape[1],
        **labels,
    )


def load_encoder(
    folder: str,
    onnx_file: str | None = None,
    pinned: Mapping[str, Any] | None = None,
    **labels: Any,
) -> Encoder:
    """Load an encoder from an ONNX transformer export with ``tokenizer.json`` or ``vocab.txt``.

    `onnx_file` is required if the folder contains multiple ONNX files. If a `pinned` model
    manifest is given, files that do not match it are rejected.
    """
    model_files = storage.files(folder)

    def read_config(name: str) -> dict[str, Any]:
        return (
            storage.read_json(storage.join(folder, name)) if name in model_files else {}
        )

    def read_text(name: str) -> str:
        return storage.read_bytes(storage.join(folder, name)).decode()

    graphs = [
        name
        for name in model_files
        if name.endswith(".onnx") and onnx_file in (None, name)
    ]
    if len(graphs) != 1:
        raise InvalidOptionError(
            f"need exactly one ONNX file in {folder}, found {graphs}"
        )
    if model_files[graphs[0]].size > MAX_MODEL_BYTES:
        raise BroadcastTooLargeError(
            f"{graphs[0]} is larger than {MAX_MODEL_BYTES} bytes"
        )

    if "tokenizer.json" in model_files:
        definition = read_text("tokenizer.json")
    else:
        vocabulary = (
            read_text("vocab.txt").replace("\r\n", "\n").removesuffix("\n").split("\n")
        )
        lowercase = read_config("tokenizer_config.json").get("do_lower_case", True)
        definition = word_piece_definition(vocabulary, lowercase)
    special_tokens = SPECIAL_TOKENS | {
        role: token["content"] if isinstance(token, dict) else token
        for role, token in read_config("special_tokens_map.json").items()
    }

    encoder = Encoder(
        TextTokenizer(definition, special_tokens),
        OnnxModel(storage.read_bytes(storage.join(folder, graphs[0]))),
        read_config("config.json").get("hidden_size", DIMENSION),
        onnx_file=graphs[0],
        **labels,
    )
    if pinned is not None:
        encoder.require_match(pinned)
    return encoder


def save_encoder(encoder: Encoder, folder: str) -> None:
    """Write a model folder that `load_encoder` and other ONNX runtimes can use."""
    tokenizer = encoder.tokenizer
    storage.write_bytes(
        storage.join(folder, encoder.onnx_file), encoder.model.to_onnx()
    )
    storage.write_bytes(
        storage.join(folder, "tokenizer.json"), tokenizer.definition.encode()
    )
    storage.write_json(
        storage.join(folder, "special_tokens_map.json"), tokenizer.special_tokens
    )
    storage.write_json(
        storage.join(folder, "config.json"), {"hidden_size": encoder.dimension}
    )
