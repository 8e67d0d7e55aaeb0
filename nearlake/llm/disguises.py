"""Transducers that reverse common PII obfuscations while tracking source offsets."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from functools import cache

# Maps Cyrillic and Greek homoglyphs to Latin letters.
_HOMOGLYPH_LETTERS = dict(
    zip(
        "асԁеһіјорԛѕԝхуАВСЕНІЈКМОРЅТХУαικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
        "acdehijopqswxyABCEHIJKMOPSTXYaikvopuABEZHIKMNOPTYX",
        strict=True,
    )
)
_HOMOGLYPH_PUNCTUATION = {"。": ".", "·": ".", "−": "-"}

# The names of the digits from 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(n) for names in _DIGIT_NAMES for n, name in enumerate(names.split())
}
_DIGIT = f"(?:{'|'.join(_DIGITS)})"
_AT = "(?:at|arroba|arobase)"
_DOT = "(?:dot|punkt|punto)"
_PLUS = "(?:plus|más)"

# Uses RE2 syntax. Every identifier requires an at sign or several digits. Non-matching text has
# neither, even after `deobfuscate`, and no character that could normalize to part of one.
PII_PREFILTER_PATTERN = (
    r"[0-9@]|[^\x00-\x7f«»¿¡À-ÿŒœ‘’“”„]"
    rf"|(?i:[(\[{{<] ?(?:{_AT}|{_DOT}|\.)|[ _]{_DOT}[ _]|[ _]{_AT}[ _][a-zéü-]+\.[a-z-]"
    rf"|\b{_DIGIT}[ ,.()-]+{_DIGIT}\b)"
)


class Alignment:
    """Maps offsets in rewritten text back to the source text."""

    def __init__(self):
        self.starts: list[int] = []
        self.edits: list[tuple[int, int, int]] = []

    def record(self, source_start: int, source_end: int, length: int) -> None:
        """Record that a source span became `length` characters. Call in left-to-right order."""
        prev_end, _, prev_source_end = self.edits[-1] if self.edits else (0, 0, 0)
        start = prev_end + source_start - prev_source_end
        self.starts.append(start)
        self.edits.append((start + length, source_start, source_end))

    def _source_of(self, offset: int) -> tuple[int, int]:
        edit_index = bisect_right(self.starts, offset) - 1
        end, source_start, source_end = (
            self.edits[edit_index] if edit_index >= 0 else (0, 0, 0)
        )
        source_offset = source_end + offset - end
        return (
            (source_start, source_end)
            if offset < end
            else (source_offset, source_offset + 1)
        )

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the smallest source span that covers a non-empty span of the rewritten text."""
        return self._source_of(start)[0], self._source_of(end - 1)[1]


class Transducer:
    """Rewrites the matches of a pattern from left to right."""

    def __init__(self, pattern: str, output: Callable[[re.Match], str]):
        self.pattern = re.compile(pattern)
        self.output = output

    def __call__(self, text: str) -> tuple[str, Alignment]:
        alignment = Alignment()

        def rewrite(match: re.Match) -> str:
            if (output := self.output(match)) != match[0]:
                alignment.record(*match.span(), len(output))
            return output

        return self.pattern.sub(rewrite, text), alignment


@cache
def _fold_to_ascii(character: str) -> str:
    """Return the ASCII equivalent of a character, or the character itself if there is none."""
    category = unicodedata.category(character)
    if category == "Nd":
        return str(unicodedata.digit(character))
    if category in ("Cf", "Pd"):
        return "-" if category == "Pd" else ""
    normalized = _HOMOGLYPH_LETTERS.get(character) or _HOMOGLYPH_PUNCTUATION.get(
        character
    )
    normalized = normalized or unicodedata.normalize("NFKC", character)
    return normalized if normalized.isascii() else character


def _bracketed(pattern: str) -> str:
    return rf" ?[(\[{{<] ?{pattern} ?[)\]}}>] ?"


_LOCAL_PART_HINT = re.compile(r"(?:[0-9_]|[A-Za-z]\.[A-Za-z])[A-Za-z]*\Z")
_HOST_WITH_OBFUSCATED_DOT = re.compile(
    rf"(?i)[a-z0-9.-]{{1,253}}+(?:{_bracketed(f'(?:{_DOT}|[.])')}| {_DOT} |_{_DOT}_)"
)


def _restore_at_sign(match: re.Match) -> str:
    """Replace an obfuscated at sign with "@".

    A bare " at " is also an ordinary word, so it is only replaced if the context suggests an email.
    """
    text = match.string
    is_word = match[0].lower() == " at " and not (
        (match[0] == " AT " and text[match.end() : match.end() + 1].islower())
        or _LOCAL_PART_HINT.search(text, max(0, match.start() - 64), match.start())
        or _HOST_WITH_OBFUSCATED_DOT.match(text, match.end())
    )
    return match[0] if is_word else "@"


_CASCADE = (
    Transducer(r"[^\x00-\x7fÀ-ÿ]", lambda match: _fold_to_ascii(match[0])),
    Transducer(
        rf"(?i){_bracketed(f'(?:{_AT}|@)')}| (?:{_AT}|@) |_{_AT}_", _restore_at_sign
    ),
    Transducer(
        rf"(?i){_bracketed(f'(?:{_DOT}|[.])')}| {_DOT} |_{_DOT}_", lambda _: "."
    ),
    Transducer(
        rf"(?i)\b{_PLUS} (?={_DIGIT}\b)|[(\[{{<] ?{_PLUS} ?[)\]}}>] ?", lambda _: "+"
    ),
    Transducer(
        rf"(?ai)\b({_DIGIT}|FÜNF|ZÉRO)\b(?:[ ,-]{{1,2}}(?=(?:{_DIGIT}|FÜNF|ZÉRO)\b))?",
        lambda match: _DIGITS[match[1].lower()],
    ),
)


def deobfuscate(text: str) -> tuple[str, Callable[[int, int], tuple[int, int]]]:
    """Normalize homoglyphs, then spelled-out or bracketed "at", "dot" and "plus", then digit words.

    Returns the deobfuscated text and a function that maps its spans back to source offsets.
    """
    alignments = []
    for transducer in _CASCADE:
        text, alignment = transducer(text)
        alignments.append(alignment)

    def to_source_span(start: int, end: int) -> tuple[int, int]:
        for alignment in reversed(alignments):
            start, end = alignment.source_span(start, end)
        return start, end

    return text, to_source_span
