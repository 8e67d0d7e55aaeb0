import hashlib
import os
import random
import sys

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nearlake.errors import InvalidOptionError
from nearlake.llm import bpe, queries
from tests.helpers import values
from tests.llm.corpora import prose, make_text_df

EDGE_CASE_TEXTS = [
    "",
    " \t\n\x1c\x85　 ",
    "It's THEY'RE ''s ?'t 'LL 12345 ½",
    "ΟΔΟΣ İstanbul Straße é 각 Å",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|startoftext|>",
    "日本語のテキスト" * 40 + "👩‍👩‍👧\x00\U00011935\U00011930\U0002ebf0",
    "a" * 255 + " " + "a" * 256 + " " + "ab" * 129 + " " + "!" * 5000,
    prose(random.Random(1), 20_000).replace(" ", ""),
]


def load_reference_tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request):
    return bpe.load_vocabulary(request.param), load_reference_tokenizer(request.param)


def assert_tokenizers_match(tokenizer_pair, texts):
    vocabulary, reference = tokenizer_pair
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert [
        text for text, a, b in zip(texts, ids.to_pylist(), expected) if a != b
    ] == []
    assert vocabulary.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_matches_reference_tokenizer_on_edge_cases(pair):
    assert_tokenizers_match(pair, EDGE_CASE_TEXTS)
    assert_tokenizers_match(pair, [""])


def test_matches_reference_tokenizer_across_unicode_code_points(pair):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x33500),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    samples = [f"A{chr(code_point)}̣ 1{chr(code_point)}" for code_point in code_points]
    assert_tokenizers_match(
        pair, [" ".join(samples[i : i + 4]) for i in range(0, len(samples), 4)]
    )


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.text() | st.text("ab' sΣ\ń."), max_size=5))
def test_matches_reference_tokenizer_on_arbitrary_texts(pair, texts):
    assert_tokenizers_match(pair, texts)


def test_column_round_trip_handles_null_duplicate_and_long_texts(spark):
    vocabulary = bpe.load_vocabulary("byte_bpe_50k.json")
    texts = [
        None,
        *EDGE_CASE_TEXTS[:6],
        "twice",
        "twice",
        prose(random.Random(2), 400_000),
    ]
    round_trip = bpe.decode(bpe.encode("text", vocabulary), vocabulary)
    assert [
        row[0] for row in make_text_df(spark, texts).select(round_trip).collect()
    ] == ["", *texts[1:]]
    assert make_text_df(spark, []).select(round_trip).collect() == []


def test_decode_skips_invalid_token_ids(spark):
    decoded = bpe.decode("ids", bpe.load_vocabulary("byte_bpe_50k.json"))
    rows = [(None,), ([],), ([64, None, -5, 10**6, 65],), ([127],)]
    assert values(spark, decoded, rows, "ids array<int>") == ["", "", "ab", "�"]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(InvalidOptionError):
        bpe.Vocabulary(
            {"model": {"type": "WordPiece"}, "added_tokens": [], "decoder": None}
        )


def test_round_trip_job_hashes_match_reference_tokenizer(spark, corpus):
    reference = load_reference_tokenizer(queries.VOCABULARY)
    expected = set()
    for doc in pq.read_table(f"{corpus}/documents.parquet").to_pylist():
        ids = reference.encode(doc["text"] or "", add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4"),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.add(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(p).hexdigest() for p in payloads),
            )
        )
    assert set(map(tuple, queries.bpe_round_trip(spark, corpus).collect())) == expected
