"""Text encoder combining a tokenizer, a token embedding model and mean pooling."""

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any, Protocol

import numpy as np

from nearlake import storage
from nearlake.errors import InvalidOptionError, CheckFailed, ArtifactMismatchError
from nearlake.functions.geometry import normalize_rows
from nearlake.functions.text import INPUT_TEMPLATE
from nearlake.functions.vectors import DIMENSION, MIN_NORM
from nearlake.models.onnx_file import Node, serialize_token_model
from nearlake.models.tokenizer import TextTokenizer

MAX_TOKENS = 256
BATCH_SIZE = 128

# Model manifest fields that determine a text's embedding.
_COMPATIBILITY_KEYS = (
    "onnx-sha256",
    "tokenizer-sha256",
    "dimension",
    "max-length",
    "pooling",
    "normalize",
)


class TokenModel(Protocol):
    """Model interface required by `Encoder`. Implementations must be picklable."""

    @property
    def inputs(self) -> Sequence[str]:
        """The names of the inputs that the model declares."""

    def states(self, feeds: Mapping[str, np.ndarray]) -> np.ndarray:
        """Return a new ``[batch, tokens, dimension]`` array of hidden states.

        Each input is an int64 array of shape ``[batch, tokens]``.
        """

    def to_onnx(self) -> bytes:
        """Serialize the model to ONNX."""


@dataclass(frozen=True, eq=False)
class TokenTable:
    """Context-independent token embedding table. `token_ids` must be in ascending order."""

    token_ids: np.ndarray
    weights: np.ndarray
    inputs = ("input_ids",)

    def states(self, feeds: Mapping[str, np.ndarray]) -> np.ndarray:
        row_indices = feeds["input_ids"]
        if self.token_ids[0] != 0 or self.token_ids[-1] != len(self.token_ids) - 1:
            row_indices = np.searchsorted(self.token_ids, row_indices)
        return self.weights.take(row_indices, axis=0)

    def to_onnx(self) -> bytes:
        lookup = Node("Gather", ["weights", "input_ids"], "states")
        return serialize_token_model(self.inputs, {"weights": self.weights}, [lookup])


class OnnxModel:
    """ONNX Runtime model whose inference session is created lazily on each worker."""

    def __init__(self, content: bytes):
        self._content = content

    def __reduce__(self):
        return OnnxModel, (self._content,)

    @cached_property
    def _session(self) -> Any:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        # Spark sets this variable to spark.task.cpus; more threads would compete with other tasks.
        options.intra_op_num_threads = int(os.environ.get("OMP_NUM_THREADS", "1"))
        return onnxruntime.InferenceSession(
            self._content, options, ["CPUExecutionProvider"]
        )

    @cached_property
    def inputs(self) -> Sequence[str]:
        return [model_input.name for model_input in self._session.get_inputs()]

    def states(self, feeds: Mapping[str, np.ndarray]) -> np.ndarray:
        (hidden_states,) = self._session.run(
            [self._session.get_outputs()[0].name], feeds
        )
        return hidden_states

    def to_onnx(self) -> bytes:
        return self._content


@dataclass(frozen=True, eq=False)
class Encoder:
    """Encodes texts as normalized embeddings.

    `repository` and `revision` are only manifest metadata. `revision` defaults to a hash derived
    from the model and tokenizer files.
    """

    tokenizer: TextTokenizer
    model: TokenModel
    dimension: int = DIMENSION
    max_length: int = MAX_TOKENS
    repository: str = "local"
    revision: str | None = None
    onnx_file: str = "onnx/weights.onnx"

    def __post_init__(self):
        if self.max_length < 2:
            raise InvalidOptionError(
                "max_length must leave room for the start and end tokens"
            )

    def token_states(self, input_ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Run the model on a padded batch, passing only the inputs that it declares."""
        available_inputs = {
            "input_ids": input_ids,
            "attention_mask": mask,
            "token_type_ids": 0 * input_ids,
        }
        if unknown_inputs := set(self.model.inputs) - set(available_inputs):
            raise ArtifactMismatchError(
                f"the model asks for inputs that a text does not have: {unknown_inputs}"
            )
        feeds = {
            name: available_inputs[name].astype(np.int64) for name in self.model.inputs
        }
        hidden_states = self.model.states(feeds)
        if hidden_states.shape != (*input_ids.shape, self.dimension):
            raise CheckFailed(
                f"states of shape {hidden_states.shape} lack dimension {self.dimension}"
            )
        return hidden_states.astype(np.float32, copy=False)

    def pool(self, input_ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Mean-pool each row's unmasked tokens. The result is bit-identical for any padding."""
        hidden_states = self.token_states(input_ids, mask)
        hidden_states[mask == 0] = 0
        return (
            hidden_states.sum(axis=1)
            / np.count_nonzero(mask, axis=1).clip(min=1)[:, None]
        )

    def encode(self, texts: Sequence[str], batch_size: int = BATCH_SIZE) -> np.ndarray:
        """Return one normalized embedding per text."""
        return self.encode_ids(self.tokenizer.batch_ids(texts), batch_size)

    def encode_ids(
        self, sequences: Sequence[np.ndarray], batch_size: int = BATCH_SIZE
    ) -> np.ndarray:
        """Encode token id sequences, batching them by length to reduce padding."""
        truncated = [ids[: self.max_length - 2] for ids in sequences]
        length_order = np.argsort([len(ids) for ids in truncated], kind="stable")
        vectors = np.empty((len(sequences), self.dimension), np.float32)
        for start in range(0, len(sequences), batch_size):
            batch_indices = length_order[start : start + batch_size]
            pooled = self.pool(*self._framed([truncated[i] for i in batch_indices]))
            if not np.isfinite(pooled).all():
                raise CheckFailed("the model gave a value that is not finite")
            vectors[batch_indices] = normalize_rows(pooled, MIN_NORM)
        return vectors

    def _framed(self, sequences: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Add start and end tokens, right-pad, and return the input ids and attention mask."""
        end_positions = np.array([[len(ids) + 1] for ids in sequences])
        positions = np.arange(end_positions.max() + 1)
        input_ids = np.where(
            positions == end_positions, self.tokenizer.end_id, self.tokenizer.pad_id
        )
        input_ids[:, 0] = self.tokenizer.start_id
        input_ids[(positions > 0) & (positions < end_positions)] = np.concatenate(
            sequences
        )
        return input_ids, positions <= end_positions

    @cached_property
    def manifest(self) -> dict[str, Any]:
        """Metadata identifying this encoder, including its file hashes and pooling settings."""
        files = self.model.to_onnx(), self.tokenizer.definition.encode()
        model_hash, tokenizer_hash = (
            storage.digest([content])["sha256"] for content in files
        )
        return {
            "repository": self.repository,
            "revision": self.revision
            or storage.digest([(model_hash + tokenizer_hash).encode()])["sha256"],
            "runtime": "onnx",
            "onnx-file": self.onnx_file,
            "onnx-sha256": model_hash,
            "tokenizer-sha256": tokenizer_hash,
            "dimension": self.dimension,
            "max-length": self.max_length,
            "pooling": "attention-mask-mean",
            "normalize": True,
            # The manifest format escapes newlines as a literal backslash-n.
            "input-template": INPUT_TEMPLATE.replace("\n", "\\n"),
        }

    def require_match(self, stored_manifest: Mapping[str, Any] | None) -> None:
        """Raise `ArtifactMismatchError` if `stored_manifest` is missing or incompatible.

        This prevents mixing embeddings from different models.
        """
        if stored_manifest is None:
            raise ArtifactMismatchError(
                "no model is recorded, so text cannot be embedded to match"
            )
        if mismatched_keys := [
            key
            for key in _COMPATIBILITY_KEYS
            if stored_manifest.get(key) != self.manifest[key]
        ]:
            raise ArtifactMismatchError(
                f"the model differs from the recorded one in {mismatched_keys}"
            )
