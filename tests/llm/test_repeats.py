import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearlake.llm import bwt, queries
from nearlake.llm.repeats import remove_repeats
from tests.llm.corpora import apply_random_edits, prose, make_text_df

STRINGS = st.lists(
    st.lists(st.sampled_from(b"\0a\xff"), max_size=40).map(bytes),
    min_size=1,
    max_size=7,
)


def sliding_windows(string, length):
    return [string[start : start + length] for start in range(len(string) - length + 1)]


def repeated_byte_masks(strings, length):
    windows_by_string = [sliding_windows(string, length) for string in strings]
    counts = Counter(window for windows in windows_by_string for window in windows)
    masks = [np.zeros(len(string), bool) for string in strings]
    for mask, windows in zip(masks, windows_by_string):
        for start, window in enumerate(windows):
            if counts[window] > 1:
                mask[start : start + length] = True
    return masks


def brute_force_repeats(texts, length):
    """Yield each text's maximal repeated spans and the bytes left after removing them."""
    strings = [(text or "").encode() for text in texts]
    for string, mask in zip(strings, repeated_byte_masks(strings, length)):
        spans = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        yield tuple(map(tuple, spans.tolist())), np.frombuffer(string, np.uint8)[
            ~mask
        ].tobytes()


def test_bwt_matches_known_example():
    symbols = bwt.transform([b"banana"]).symbols
    assert (
        "".join(chr(symbol - 1) if symbol else "$" for symbol in symbols) == "annb$aa"
    )


@settings(max_examples=300, deadline=None)
@given(STRINGS, STRINGS)
def test_merged_shards_match_unsharded_bwt(first, second):
    shards = [bwt.transform(strings).symbols for strings in (first, second)]
    merged = np.concatenate(shards)[bwt.merge_shards(shards, 41).interleave]
    assert merged.tolist() == bwt.transform(first + second).symbols.tolist()


@settings(max_examples=400, deadline=None)
@given(STRINGS, st.integers(1, 13), st.integers(1, 4), st.booleans())
def test_repeated_spans_match_brute_force(strings, length, num_shards, duplicate_first):
    copies = np.array([1 + duplicate_first] + [1] * (len(strings) - 1))
    masks = [np.zeros(len(string), bool) for string in strings]
    passages = bwt.find_passages(strings, copies, length, num_shards)
    for i, start, end in passages.repeated.T:
        masks[i][start:end] = True
    assert all(
        map(
            np.array_equal,
            masks,
            repeated_byte_masks(strings + strings[:duplicate_first], length),
        )
    )
    distinct_windows = [
        w
        for i, a, b in passages.distinct.T
        for w in sliding_windows(strings[i][a:b], length)
    ]
    assert sorted(distinct_windows) == sorted(
        {w for string in strings for w in sliding_windows(string, length)}
    )


@pytest.mark.parametrize("length, home_bytes", [(400, 1 << 20), (48, 1500)])
def test_corpus_matches_brute_force(spark, length, home_bytes):
    rng = random.Random(length)
    passage = prose(rng, length // 3)
    long_text = prose(rng, 30_000, "bb")
    exact, too_short = (prose(rng, length)[:size] for size in (length, length - 1))
    texts = [None, "", "tiny", "tiny", "a" * length, "b" * (length + 1), "xy" * 90_000]
    texts += [
        f"1{exact}2",
        f"3{exact}4",
        f"5{too_short}6",
        f"7{too_short}8",
        exact[:30],
        exact[30:],
    ]
    texts += [
        f"{passage}é",
        f"{passage}ê",
        long_text,
        apply_random_edits(rng, long_text, 200),
        prose(rng, 300, "cc") * 2,
    ]
    texts += [f"{prose(rng, 40)} {passage} {prose(rng, 40)}" for _ in range(100)]
    texts += [apply_random_edits(rng, passage, 2) for _ in range(30)] + [
        prose(rng, 200) for _ in range(30)
    ]
    ids = [*range(len(texts)), None, None, 5, 5, 5]
    texts += [prose(rng, 200), prose(rng, 200), *[prose(rng, 200)] * 2, prose(rng, 200)]

    docs = make_text_df(spark, texts, ids)
    result = remove_repeats(docs, length, home_bytes=home_bytes)
    assert result.columns == [*docs.columns, "repeats", "kept"]
    rows = [
        (r["doc_id"], (tuple(map(tuple, r["repeats"])), r["kept"]))
        for r in result.collect()
    ]
    assert Counter(rows) == Counter(zip(ids, brute_force_repeats(texts, length)))


def test_empty_table(spark):
    assert remove_repeats(make_text_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, small_corpus):
    docs = pq.read_table(f"{small_corpus}/documents.parquet").to_pydict()
    expected = set()
    for doc_id, text, (spans, remaining) in zip(
        docs["doc_id"], docs["text"], brute_force_repeats(docs["text"], 400)
    ):
        size = len((text or "").encode())
        expected.add(
            (
                doc_id,
                size,
                size - len(remaining),
                len(spans),
                hashlib.sha256(remaining).hexdigest(),
            )
        )
    assert (
        set(map(tuple, queries.cut_repeated_passages(spark, small_corpus).collect()))
        == expected
    )
