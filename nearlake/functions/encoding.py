"""Column functions for each encoder step: tokenization, inference, pooling and embedding."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from nearlake.errors import require_positive
from nearlake.functions.batches import ColumnLike, apply_arrow_udf, to_lists, to_packed
from nearlake.models.encoder import BATCH_SIZE, Encoder
from nearlake.runtime import broadcast_model

# Texts are deduplicated and sorted by length within slices of this many rows.
_TEXTS_PER_SLICE = 4096


def token_ids(encoder: Encoder, text: ColumnLike) -> Column:
    """Tokenize `text` into ids, without truncation or start and end tokens."""
    broadcast_tokenizer = broadcast_model(encoder.tokenizer)

    def tokenize(texts: pa.Array) -> pa.Array:
        sequences = broadcast_tokenizer.value.batch_ids(texts.to_pylist())
        return to_lists(
            np.concatenate(sequences), np.array([len(ids) for ids in sequences])
        )

    return apply_arrow_udf(tokenize, "array<bigint>", text)


def embedding(
    encoder: Encoder,
    text: ColumnLike,
    *,
    batch_size: int = BATCH_SIZE,
    packed: bool = False
) -> Column:
    """Embed `text` as a unit vector: tokenize, run inference, pool and validate in one UDF.

    Duplicate texts within a slice are embedded once. Use `packed` when the vector is only needed
    for indexing or search.
    """
    require_positive(batch_size=batch_size)
    broadcast_encoder = broadcast_model(encoder)

    def embed(texts: pa.Array) -> pa.Array:
        dict_encoded = texts.dictionary_encode()
        vectors = broadcast_encoder.value.encode(
            dict_encoded.dictionary.to_pylist(), batch_size
        )
        vectors = vectors[dict_encoded.indices.to_numpy()]
        if not packed:
            return to_lists(vectors)
        # Adding zero normalizes -0.0 to 0.0, so the bytes match the output of `pack`.
        return to_packed(np.add(vectors, 0, out=vectors))

    return_type = "binary" if packed else "array<float>"
    return apply_arrow_udf(
        embed, return_type, text, slice_rows=max(_TEXTS_PER_SLICE, batch_size)
    )


def token_embedding(encoder: Encoder, input_ids: ColumnLike) -> Column:
    """Compute a text's `embedding` from its `token_ids`."""
    broadcast_encoder = broadcast_model(encoder)

    def embed_ids(ids: pa.Array) -> pa.Array:
        return to_lists(
            broadcast_encoder.value.encode_ids(ids.to_numpy(zero_copy_only=False))
        )

    return apply_arrow_udf(embed_ids, "array<float>", input_ids)


def token_states(
    encoder: Encoder,
    input_ids: ColumnLike,
    mask: ColumnLike,
    batch_size: int = BATCH_SIZE,
) -> Column:
    """Return the model's hidden state at each position of a token sequence."""
    require_positive(batch_size=batch_size)
    broadcast_encoder = broadcast_model(encoder)

    def infer(ids: pa.Array, masks: pa.Array) -> pa.Array:
        model = broadcast_encoder.value
        states = model.token_states(
            _pad_rows(ids, model.tokenizer.pad_id), _pad_rows(masks, 0)
        )
        return to_lists(
            to_lists(states[_valid_mask(ids)]), ids.value_lengths().to_numpy()
        )

    return apply_arrow_udf(
        infer, "array<array<float>>", input_ids, mask, slice_rows=batch_size
    )


def pooled_states(
    encoder: Encoder,
    input_ids: ColumnLike,
    mask: ColumnLike,
    batch_size: int = BATCH_SIZE,
) -> Column:
    """Compute ``mean_pool(token_states(...), mask)``, keeping the hidden states on the worker."""
    require_positive(batch_size=batch_size)
    broadcast_encoder = broadcast_model(encoder)

    def pool(ids: pa.Array, masks: pa.Array) -> pa.Array:
        model = broadcast_encoder.value
        pooled = model.pool(_pad_rows(ids, model.tokenizer.pad_id), _pad_rows(masks, 0))
        return to_lists(pooled.astype(np.float32))

    return apply_arrow_udf(pool, "array<float>", input_ids, mask, slice_rows=batch_size)


def _valid_mask(sequences: pa.Array) -> np.ndarray:
    """Return a mask of the non-padding positions when `sequences` are padded to the longest."""
    lengths = sequences.value_lengths().to_numpy()
    return np.arange(lengths.max()) < lengths[:, None]


def _pad_rows(sequences: pa.Array, pad_value: int) -> np.ndarray:
    is_valid = _valid_mask(sequences)
    matrix = np.full(is_valid.shape, pad_value, np.int64)
    matrix[is_valid] = sequences.flatten().to_numpy()
    return matrix
