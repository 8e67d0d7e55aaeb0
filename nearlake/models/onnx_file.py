"""Minimal ONNX serializer for saving small graphs without the ``onnx`` package.

An ONNX file is a protocol buffer. The field numbers below come from the public ``onnx.proto``.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

_IR_VERSION = 8
_OPSET = 13
_ELEMENT_TYPES = {"float32": 1, "int64": 7}
_ATTRIBUTE_TYPE_INTS = 7


class Node(NamedTuple):
    operator: str
    inputs: Sequence[str]
    output: str
    attributes: Mapping[str, Sequence[int]] = {}


def _encode_varint(value: int) -> bytes:
    chunks = [
        value >> shift & 0x7F for shift in range(0, max(value.bit_length(), 1), 7)
    ]
    return bytes([chunk | 0x80 for chunk in chunks[:-1]] + chunks[-1:])


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    parts = []
    for field_number, value in fields:
        if isinstance(value, int):
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
        else:
            payload = value.encode() if isinstance(value, str) else value
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(payload)),
                payload,
            ]
    return b"".join(parts)


def _encode_tensor(name: str, values: np.ndarray) -> bytes:
    shape = [(1, size) for size in values.shape]
    element_type = _ELEMENT_TYPES[values.dtype.name]
    return _encode_message(*shape, (2, element_type), (8, name), (9, values.tobytes()))


def _encode_node(node: Node) -> bytes:
    attributes = [
        (
            5,
            _encode_message(
                (1, name), *((8, value) for value in values), (20, _ATTRIBUTE_TYPE_INTS)
            ),
        )
        for name, values in node.attributes.items()
    ]
    inputs = [(1, name) for name in node.inputs]
    return _encode_message(*inputs, (2, node.output), (4, node.operator), *attributes)


def _encode_value_info(name: str, element_type: str, axes: Sequence[str]) -> bytes:
    shape = _encode_message(*((1, _encode_message((2, axis))) for axis in axes))
    tensor_type = _encode_message((1, _ELEMENT_TYPES[element_type]), (2, shape))
    return _encode_message((1, name), (2, _encode_message((1, tensor_type))))


def serialize_token_model(
    inputs: Sequence[str], initializers: Mapping[str, np.ndarray], nodes: Sequence[Node]
) -> bytes:
    """Serialize a model with int64 ``[batch, tokens]`` inputs to ONNX.

    The last node produces the model's output: the hidden state of each token.
    """
    graph = _encode_message(
        *((1, _encode_node(node)) for node in nodes),
        (2, "encoder"),
        *((5, _encode_tensor(name, values)) for name, values in initializers.items()),
        *(
            (11, _encode_value_info(name, "int64", ["batch", "tokens"]))
            for name in inputs
        ),
        (
            12,
            _encode_value_info(
                nodes[-1].output, "float32", ["batch", "tokens", "dimension"]
            ),
        ),
    )
    return _encode_message(
        (1, _IR_VERSION), (7, graph), (8, _encode_message((2, _OPSET)))
    )
