"""Byte-pair encoding and decoding of text columns, with token ids that match ``tokenizers``.

No shuffle is needed: the vocabulary is broadcast, and each task applies merges once per distinct
word in a batch slice, using the contiguous rank arrays in `nearlake.llm.merging`.
"""

import json
import os
import re
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from tokenizers import Regex, normalizers, pre_tokenizers

from nearlake import storage
from nearlake.errors import InvalidOptionError, BroadcastTooLargeError
from nearlake.functions.batches import (
    ColumnLike,
    lengths_to_offsets,
    to_lists,
    to_struct,
)
from nearlake.llm.merging import MergeTable
from nearlake.llm.texts import python_values, apply_sliced_udf, sanitize_text
from nearlake.runtime import broadcast_model

MAX_VOCABULARY_BYTES = 64 << 20

# The word pattern used by a ByteLevel pre-tokenizer when ``use_regex`` is set.
_BYTE_LEVEL_WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The word pattern for vocabularies that drop whitespace. It never matches or looks ahead at any.
_SPACELESS_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_COLLAPSE_WHITE_SPACE = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

_IRREGULAR_WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f](?:[^\S\x1c-\x1f]+|(?<! ))")
_NON_LATIN = re.compile(r"[^\x00-ɏ]")


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if printable, else the next unused one from U+0100."""
    fallbacks = map(chr, range(0x100, 0x200))
    return [
        c if c.isprintable() and c != " " else next(fallbacks)
        for c in map(chr, range(256))
    ]


@cache
def _is_unicode_stable(character: str) -> bool:
    """Return whether Python and ``tokenizers`` treat a character alike across Unicode versions."""
    category = unicodedata.category(character)
    affects_nfc = category[0] == "M" or unicodedata.decomposition(character)
    return (
        unicodedata.ucd_3_2_0.category(character) if affects_nfc else category
    ) != "Cn"


def _steps(section: dict | None, steps_key: str) -> list[dict]:
    return section.get(steps_key, [section]) if section else []


class _PreTokenizer:
    """Normalizes text and splits it into words. BPE merges never cross word boundaries.

    When `drops_spaces` is set, newlines are still emitted as words to preserve line boundaries.
    """

    def __init__(self, config: dict):
        self.steps = []
        for step in _steps(config["normalizer"], "normalizers"):
            if (
                step["type"] not in ("NFC", "Lowercase")
                and step != _COLLAPSE_WHITE_SPACE
            ):
                raise InvalidOptionError(f"unsupported normalizer: {step}")
            self.steps.append(step["type"])
        match _steps(config["pre_tokenizer"], "pretokenizers"):
            case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
                self.pattern = regex.compile(_BYTE_LEVEL_WORDS)
            case [
                {
                    "pattern": {"Regex": word_pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]:
                self.pattern = regex.compile(word_pattern)
            case other:
                raise InvalidOptionError(f"unsupported pre-tokenizer: {other}")
        added = "".join(token["content"] for token in config["added_tokens"])
        self.drops_spaces = self.pattern.pattern == _SPACELESS_WORDS and not re.search(
            r"\s", added
        )
        if self.drops_spaces:
            self.steps = [step for step in self.steps if step != "Replace"]
            self.pattern = regex.compile(rf"{_SPACELESS_WORDS}|\n")

    def words(self, text: str) -> list[str]:
        if not text.isascii() and not all(
            map(_is_unicode_stable, set(_NON_LATIN.findall(text)))
        ):
            return self._words_by_package(text)
        for step in self.steps:
            if step == "NFC":
                text = unicodedata.normalize("NFC", text)
            elif step == "Lowercase":
                # Match per-character lowercasing, which never produces a word-final sigma.
                text = text.replace("Σ", "σ").lower()
            else:
                text = _IRREGULAR_WHITE_SPACE.sub(" ", text)
        return self.pattern.findall(text)

    def _words_by_package(self, text: str) -> list[str]:
        """Pre-tokenize with ``tokenizers`` and its own Unicode tables (slow path)."""
        for step in self.steps:
            args = (Regex(r"\s+"), " ") if step == "Replace" else ()
            text = getattr(normalizers, step)(*args).normalize_str(text)
        splitter = pre_tokenizers.Split(
            Regex(self.pattern.pattern), "removed", invert=True
        )
        return [word for word, _ in splitter.pre_tokenize_str(text)]


class Vocabulary:
    """A byte-level BPE vocabulary built from a parsed ``tokenizer.json``.

    Added tokens encode directly to their ids. No special tokens are prepended or appended, and
    the file's truncation and padding settings are ignored.
    """

    def __init__(self, config: dict):
        model = config["model"]
        added_tokens = config["added_tokens"]
        decoder = (config["decoder"] or {}).get("type")
        if (
            model["type"] != "BPE"
            or decoder not in (None, "ByteLevel")
            or any(map(model.get, _UNSUPPORTED_OPTIONS))
            or any(
                token[option]
                for token in added_tokens
                for option in _UNSUPPORTED_TOKEN_OPTIONS
            )
        ):
            raise InvalidOptionError(
                "only plain byte-level BPE vocabularies are supported"
            )
        ids, alphabet = model["vocab"], _byte_alphabet()
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        word_suffix = model.get("end_of_word_suffix") or ""
        self.splitter = _PreTokenizer(config)
        self.merges = MergeTable((ids[a], ids[b], ids[a + b]) for a, b in pairs)
        self.inner_byte = np.array([ids[symbol] for symbol in alphabet], np.int32)
        self.last_byte = np.array(
            [ids[symbol + word_suffix] for symbol in alphabet], np.int32
        )

        self.added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = "|".join(
            map(re.escape, sorted(self.added, key=len, reverse=True))
        )
        self.added_pattern = re.compile(f"({longest_first or '(?!)'})")

        char_to_byte = {symbol: byte for byte, symbol in enumerate(alphabet)}
        id_to_token = {
            token_id: token for token, token_id in (ids | self.added).items()
        }
        decoded = [None] * (max(id_to_token) + 1)
        for token_id, token in id_to_token.items():
            as_bytes = decoder and set(token) <= char_to_byte.keys()
            decoded[token_id] = (
                bytes(map(char_to_byte.get, token)) if as_bytes else token.encode()
            )
        self.spellings = pa.array(decoded, pa.binary())
        self.separator = b"" if decoder else b" "

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. The input must not contain nulls."""
        if not self.splitter.drops_spaces:
            return self._encode_whole(texts.to_pylist())
        # Whitespace-delimited chunks are context-independent, so encode each distinct chunk once.
        chunks = pc.ascii_split_whitespace(texts)
        dict_array = chunks.flatten().dictionary_encode()
        lines = "\n".join([*python_values(dict_array.dictionary), ""])
        ids = self._encode_whole([lines]).values.to_numpy()
        is_newline = ids == self.last_byte[ord("\n")]
        counts = np.diff(np.flatnonzero(is_newline), prepend=-1) - 1
        by_chunk = to_lists(ids[~is_newline], counts).take(dict_array.indices)
        return pa.ListArray.from_arrays(
            by_chunk.offsets.take(chunks.offsets), by_chunk.values
        )

    def _encode_whole(self, texts: list[str]) -> pa.Array:
        words, word_offsets, added_ids = [], [0], {}
        for text in texts:
            for index, part in enumerate(self.added_pattern.split(text)):
                if index % 2:
                    added_ids[len(words)] = self.added[part]
                # A one-byte word yields exactly one token, so use it as an added-token placeholder.
                words += ["!"] if index % 2 else self.splitter.words(part)
            word_offsets.append(len(words))

        dict_array = pa.array(words, pa.string()).dictionary_encode()
        lengths = pc.binary_length(dict_array.dictionary).to_numpy()
        content = np.frombuffer(
            dict_array.dictionary.buffers()[2] or b"", np.uint8, lengths.sum()
        )
        symbols = self.inner_byte[content]
        word_ends = np.cumsum(lengths) - 1
        symbols[word_ends] = self.last_byte[content[word_ends]]
        by_word = to_lists(*self.merges.encode(symbols, lengths)).take(
            dict_array.indices
        )

        ids = by_word.values.to_numpy().copy()
        offsets = by_word.offsets.to_numpy()
        ids[offsets[list(added_ids)]] = list(added_ids.values())
        return pa.ListArray.from_arrays(offsets[word_offsets], ids)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self.spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.spellings)))
        )
        valid_offsets = lengths_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        counts = np.diff(
            valid_offsets[
                lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ]
        )
        joined = pc.binary_join(to_lists(tokens.drop_null(), counts), self.separator)
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def load_vocabulary(name: str, folder: str | None = None) -> Vocabulary:
    """Load a ``tokenizer.json`` file from `folder`, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if folder is None:
        raise InvalidOptionError("give the vocabulary's folder, or set TOKENIZER_DIR")
    with storage.open_file(storage.join(folder, name)) as source:
        if source.size() > MAX_VOCABULARY_BYTES:
            raise BroadcastTooLargeError(
                f"{name} has more than {MAX_VOCABULARY_BYTES} bytes"
            )
        return Vocabulary(json.loads(source.read()))


def encode(text: ColumnLike, vocabulary: Vocabulary) -> Column:
    """Encode text as ``array<int>`` token ids, without truncation. Null or empty text gives []."""
    broadcast_vocab = broadcast_model(vocabulary)

    def bpe_encode(texts):
        return broadcast_vocab.value.encode(texts)

    return apply_sliced_udf(bpe_encode, "array<int>", sanitize_text(text))


def decode(ids: ColumnLike, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text using the vocabulary's decoder.

    Without a decoder, tokens are joined with spaces. Added tokens are kept. Null and unknown ids
    are skipped, a null array decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    broadcast_vocab = broadcast_model(vocabulary)

    def bpe_decode(id_lists):
        return broadcast_vocab.value.decode(id_lists)

    return apply_sliced_udf(bpe_decode, "string", ids)


def round_trip(text: ColumnLike, vocabulary: Vocabulary) -> Column:
    """Encode and decode text in one step, to inspect the input a model would receive.

    Returns a struct of ``packed_ids`` (little-endian unsigned 32-bit token ids, the format that
    training data loaders read) and the ``decoded`` text.
    """
    broadcast_vocab = broadcast_model(vocabulary)

    def bpe_round_trip(texts):
        ids = broadcast_vocab.value.encode(texts)
        buffers = [4 * ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")]
        packed = pa.Array.from_buffers(
            pa.binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
        )
        return to_struct(packed_ids=packed, decoded=broadcast_vocab.value.decode(ids))

    return apply_sliced_udf(
        bpe_round_trip, "packed_ids binary, decoded string", sanitize_text(text)
    )
