"""Article text cleaning and model input formatting, using only built-in Spark functions."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    substring,
    trim,
    when,
)

from nearlake.functions.batches import ColumnLike, column

# Lead paragraph length limits (in code points of normalized text) and the model input template.
MIN_LEAD_CHARS = 80
MAX_LEAD_CHARS = 1600
INPUT_TEMPLATE = "{title}\n\n{text}"

# Unicode White_Space plus the separators U+001C to U+001F. Java's \s covers neither set.
WHITE_SPACE = (
    r"[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# Matches up to the next whitespace character other than a plain space. Printable ASCII has a fast
# path because Java scans it several times faster than it tests the character class above.
_UP_TO_IRREGULAR_WHITE_SPACE = (
    rf"\G((?:[ -~]++|[^{WHITE_SPACE[1:-1]}]++)*+){WHITE_SPACE}"
)
_BLANK_LINE = rf"\n{WHITE_SPACE}*\n"
_INTEGER = rf"\A{WHITE_SPACE}*+([+-]?[0-9]++){WHITE_SPACE}*+\z"


def normalize_text(text: ColumnLike) -> Column:
    """Collapse runs of whitespace to one space and trim; null becomes the empty string."""
    spaced = regexp_replace(
        coalesce(text, lit("")), _UP_TO_IRREGULAR_WHITE_SPACE, "$1 "
    )
    return trim(regexp_replace(spaced, "  +", " "))


def is_blank(text: ColumnLike) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    return coalesce(column(text).rlike(rf"\A{WHITE_SPACE}*+\z"), lit(True))


def first_long_paragraph(text: ColumnLike, min_chars: int = MIN_LEAD_CHARS) -> Column:
    """Return the first normalized paragraph with at least `min_chars` code points, or null.

    Normalization is skipped for later paragraphs and for those whose raw text is already too short.
    """

    def meets_min_length(paragraph: Column) -> Column:
        return length(paragraph) >= min_chars

    return aggregate(
        split(text, _BLANK_LINE),
        lit(None).cast("string"),
        lambda acc, paragraph: when(meets_min_length(acc), acc).when(
            meets_min_length(paragraph), normalize_text(paragraph)
        ),
        lambda acc: when(meets_min_length(acc), acc),
    )


def lead_paragraph(
    text: ColumnLike, min_chars: int = MIN_LEAD_CHARS, max_chars: int = MAX_LEAD_CHARS
) -> Column:
    """Return the first long paragraph, else the full normalized text, truncated to `max_chars`."""
    lead = coalesce(first_long_paragraph(text, min_chars), normalize_text(text))
    return substring(lead, 1, max_chars)


def parse_page_id(text: ColumnLike) -> Column:
    """Parse a decimal bigint with optional sign and padding; return null if invalid or too large."""
    return regexp_extract(column(text).cast("string"), _INTEGER, 1).try_cast("bigint")


def render_input(template: str = INPUT_TEMPLATE) -> Column:
    """Fill each ``{name}`` placeholder in `template` from the column of the same name."""
    parts = []
    for literal, name, _, _ in string.Formatter().parse(template):
        parts.append(lit(literal))
        if name:
            parts.append(col(name).cast("string"))
    return concat_ws("", *parts)
