"""Text to token ids, through the ``tokenizers`` package."""

import json
import os
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers, processors

from nearlake.errors import CheckFailed

# BERT's special tokens, under the names that a model folder gives them.
SPECIAL_TOKENS = {
    "pad_token": "[PAD]",
    "unk_token": "[UNK]",
    "cls_token": "[CLS]",
    "sep_token": "[SEP]",
    "mask_token": "[MASK]",
}

# The classes of characters that BERT's tokenization drops, and those that are a word on their own.
_CONTROL_CHAR = r"(?![\t\n\r])[\x{fffd}\p{Cc}\p{Cf}\p{Co}]"
_PUNCTUATION_OR_CJK = r"[\p{P}\p{Unified_Ideograph}!-/:-@\[-`{-~]"
# Unicode 16 moved U+1171E to another class. It is named so that no version changes a token.
_NONSPACING_MARK = r"[\p{Mn}\x{1171e}]"

# Together these keep the remembered words below 100 MB, and usually below 30.
_WORD_CACHE_SIZE = 1 << 17
_MAX_CACHED_WORD_LENGTH = 24
_ENCODE_BATCH_SIZE = 256


class TextTokenizer:
    """A tokenizer that can be sent to tasks.

    `definition` is the content of a ``tokenizer.json``. `renumbering` maps its ids, which are
    small and dense, to those of a vocabulary that numbers its tokens otherwise.
    """

    def __init__(
        self,
        definition: str,
        special_tokens: Mapping[str, str] = SPECIAL_TOKENS,
        renumbering: np.ndarray | None = None,
    ):
        self.definition = definition
        self.special_tokens = dict(special_tokens)
        self._renumbering = renumbering
        # The other cores belong to other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._engine = Tokenizer.from_str(definition)
        self._engine.no_truncation()
        self._engine.no_padding()
        self._by_word = _splits_on_whitespace(json.loads(definition))
        self._known_words: dict[str, bytes] = {}
        self.pad_id = self._special_id("pad_token")
        self.unknown_id = self._special_id("unk_token")
        self.start_id = self._special_id("cls_token")
        self.end_id = self._special_id("sep_token")

    def __reduce__(self):
        return TextTokenizer, (self.definition, self.special_tokens, self._renumbering)

    def ids(self, text: str) -> np.ndarray:
        """The ids of all tokens of `text`, without the enclosing start and end tokens."""
        return self.batch_ids([text])[0]

    def batch_ids(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The `ids` of each text.

        Words repeat far more than texts do, so where it is safe each word is tokenized once, and
        remembered if it is short. That is over ten times faster than tokenizing every text afresh.
        """
        if not self._by_word:
            return self._encode(texts)
        return [
            ids for batch in _iter_batches(texts) for ids in self._encode_by_word(batch)
        ]

    def _encode_by_word(self, texts: Sequence[str]) -> list[np.ndarray]:
        if len(self._known_words) > _WORD_CACHE_SIZE:
            self._known_words = {}
        known = self._known_words
        rows = [text.replace("\n", " ").split(" ") for text in texts]
        new = list(set().union(*rows).difference(known))
        known.update(zip(new, (ids.tobytes() for ids in self._encode(new))))
        found = [
            np.frombuffer(b"".join(map(known.get, words)), np.int64) for words in rows
        ]
        for word in new:
            if len(word) > _MAX_CACHED_WORD_LENGTH:
                del known[word]
        return found

    def _renumbered(self, ids: Sequence[int]) -> np.ndarray:
        ids = np.array(ids, np.int64)
        return ids if self._renumbering is None else self._renumbering[ids]

    def _encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        return [
            self._renumbered(encoding.ids)
            for batch in _iter_batches(texts)
            for encoding in self._engine.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]

    def _special_id(self, role: str) -> int:
        token_id = self._engine.token_to_id(self.special_tokens[role])
        if token_id is None:
            raise CheckFailed(f"the vocabulary lacks {self.special_tokens[role]}")
        return int(self._renumbered([token_id])[0])


def _iter_batches(texts: Sequence[str]) -> Iterator[Sequence[str]]:
    return (
        texts[at : at + _ENCODE_BATCH_SIZE]
        for at in range(0, len(texts), _ENCODE_BATCH_SIZE)
    )


def _use_current_unicode(engine: Tokenizer) -> Tokenizer:
    """Give `engine` BERT's uncased steps, without the outdated tables of the package's own."""
    engine.normalizer = normalizers.Sequence(
        [
            normalizers.Replace(Regex(_CONTROL_CHAR), ""),
            normalizers.NFD(),
            normalizers.Replace(Regex(_NONSPACING_MARK), ""),
            normalizers.Lowercase(),
        ]
    )
    alone = pre_tokenizers.Split(Regex(_PUNCTUATION_OR_CJK), "isolated")
    engine.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), alone]
    )
    return engine


def _splits_on_whitespace(definition: dict) -> bool:
    """Whether no token can span, or depend on, the space between two words."""
    names = ("normalizer", "pre_tokenizer")
    current = json.loads(_use_current_unicode(Tokenizer(models.WordPiece())).to_str())
    kinds = [(definition.get(name) or {}).get("type") for name in names]
    is_bert = kinds == ["BertNormalizer", "BertPreTokenizer"] or all(
        definition.get(name) == current[name] for name in names
    )
    added = "".join(token["content"] for token in definition.get("added_tokens", ()))
    return is_bert and not {" ", "\n"} & set(added)


def word_piece_definition(
    vocabulary: Sequence[str], lowercase: bool = True, *, current_unicode: bool = False
) -> str:
    """The ``tokenizer.json`` of a BERT tokenizer whose ids are positions in `vocabulary`.

    A trained model needs the character classes that it was trained with. `current_unicode` is for
    other uncased models: it also knows the marks, format characters and punctuation added since.
    """
    ids = {token: position for position, token in enumerate(vocabulary)}
    if absent := [token for token in SPECIAL_TOKENS.values() if token not in ids]:
        raise CheckFailed(f"the vocabulary lacks {absent}")
    start = SPECIAL_TOKENS["cls_token"]
    end = SPECIAL_TOKENS["sep_token"]
    engine = Tokenizer(models.WordPiece(ids, unk_token=SPECIAL_TOKENS["unk_token"]))
    engine.normalizer = normalizers.BertNormalizer(lowercase=lowercase)
    engine.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    engine.post_processor = processors.BertProcessing(
        (end, ids[end]), (start, ids[start])
    )
    engine.add_special_tokens(list(SPECIAL_TOKENS.values()))
    return (_use_current_unicode(engine) if current_unicode else engine).to_str()
