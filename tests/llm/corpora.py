"""Synthetic text and DataFrame generators for tests."""

import random

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "row",
        "size",
        "label",
        "count",
        "content",
        "spans",
        "place",
        "id",
        "address",
    ),
    *("_row", "_size", "_place", "_language", "_units", "_share", "__ring"),
)

SYLLABLES = {
    "aa": "ka ki ku to mo na ri su he".split(),
    "bb": "sch ung ein ach ber öt zw pf".split(),
    "cc": "да не то ра ви шо лу же".split(),
}


def words(rng: random.Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def prose(rng: random.Random, count: int, lang: str = "aa") -> str:
    return " ".join(words(rng, count, lang))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply `num_edits` random word substitutions, insertions or deletions to `text`."""
    tokens = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(tokens))
        tokens[i : i + 1] = words(
            rng, rng.choice([0, 1, 1, 2]) or int(len(tokens) == 1)
        )
    return " ".join(tokens)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def make_text_df(spark, texts, ids=None):
    """Create a DataFrame with ``doc_id``, ``text`` and the `CONFLICTING_COLUMNS`."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)
    )
