"""Test that backtracking BPE produces exactly the same tokens as rank-based merging."""

import hashlib
import random
import time

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from policybook.llm import bpe, token_memo
from policybook.llm.queries import token_round_trip
from policybook.llm.sources import read_tokenizer_file
from policybook.llm.token_memo import SPLIT_PATTERN, TOKEN_DTYPE
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, make_edge_case_corpus
from tests.support import assert_same_rows, collect_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000'sa1é.-漢🙂\u0301²",
    "  ",
    "'ll",
    "the",
    "\n\n",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=14
).map("".join)


def make_reference_encoder(ranks: dict[bytes, int]):
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(
        encoding.encode_ordinary(text or ""), TOKEN_DTYPE
    ).tobytes()


@pytest.fixture(scope="module")
def ranks(spark) -> dict[bytes, int]:
    return bpe.parse_ranks(read_tokenizer_file(spark, "byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    ranks = bpe.parse_ranks(read_tokenizer_file(spark, name))
    vocabulary = bpe.Vocabulary(ranks)
    reference_encode = make_reference_encoder(ranks)

    @given(st.lists(TEXT_STRATEGY, max_size=6))
    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    def check_round_trip(texts: list[str]) -> None:
        ids = vocabulary.memo.encode(pa.array(texts, pa.string()))
        assert ids.to_pylist() == list(map(reference_encode, texts))
        assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]

    check_round_trip()


def test_encodes_long_words_in_linear_time(ranks):
    vocabulary = bpe.Vocabulary(ranks)
    rng = random.Random(0)
    texts = ["a" * 100_001, "-" * 50_003, "".join(rng.choices("abehinst", k=100_000))]
    start_time = time.process_time()
    ids = vocabulary.memo.encode(pa.array(texts)).to_pylist()
    assert time.process_time() - start_time < 20
    assert ids == list(map(make_reference_encoder(ranks), texts))


def test_full_cache_evicts_newest_words(monkeypatch):
    monkeypatch.setattr(token_memo, "MEMO_BYTES", 300)
    misses = []
    cache = token_memo.TokenCache(
        lambda words: misses.extend(words) or [b"1234"] * len(words)
    )
    for _ in range(2):
        assert cache.encode(pa.array(["a b b c"])).to_pylist() == [b"1234" * 4]
    assert misses == ["a", " b", " c", " b", " c"]


def test_sample_round_trips(spark, sample, ranks):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = reference_encode(text)
        return (
            doc_id,
            len(ids) // 4,
            *(hashlib.sha256(x).hexdigest() for x in (ids, text.encode())),
        )

    reference_encode = make_reference_encoder(ranks)
    rows = pq.read_table(
        f"{sample}/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    assert_same_rows(
        token_round_trip(spark, sample), [build_expected_row(**row) for row in rows]
    )


def test_edge_case_rows(spark, ranks):
    reference_encode = make_reference_encoder(ranks)
    assert_same_rows(
        bpe.decode(bpe.encode(make_edge_case_corpus(spark), ranks), ranks),
        [
            (doc_id, reference_encode(text), (text or "").encode())
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )


def test_empty_input(spark, ranks):
    assert (
        collect_rows(bpe.decode(bpe.encode(make_corpus(spark, []), ranks), ranks)) == []
    )


def test_rejects_unknown_ids_and_incomplete_vocabularies(ranks):
    with pytest.raises(IndexError):
        bpe.Vocabulary(ranks).decode(
            pa.array([np.array([50_256], TOKEN_DTYPE).tobytes()])
        )
    with pytest.raises(ValueError):
        bpe.Vocabulary({b"a": 0})
