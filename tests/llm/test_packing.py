"""Test that sequence packing preserves all tokens, needs little padding and uses first fit."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from policybook.llm import packing
from policybook.llm.queries import packing_plan
from policybook.llm.sources import read_tokenizer_file
from policybook.llm.token_memo import TOKEN_DTYPE
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def definition(spark) -> str:
    return read_tokenizer_file(spark, "byte_bpe_50k.json")


def expected_pieces(
    definition: str, rows: list[tuple], capacity: int = 2048
) -> list[tuple]:
    tokenizer = Tokenizer.from_str(definition)
    chunks = []
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            TOKEN_DTYPE,
        )
        for start in range(0, len(ids), capacity):
            chunk = ids[start : start + capacity]
            chunks.append((doc_id, start, len(chunk), len(ids), chunk.tobytes()))
    return chunks


def get_validated_sequence_lengths(packed_chunks: list) -> list[int]:
    """Assert that each sequence's chunks are contiguous and return the sequence lengths."""
    lengths = defaultdict(int)
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


def test_packs_all_sample_tokens_with_little_padding(spark, sample, definition):
    packed_chunks = packing_plan(spark, sample).collect()
    table = pq.read_table(f"{sample}/documents.parquet", columns=["doc_id", "text"])
    chunks = expected_pieces(definition, list(zip(*table.to_pydict().values())))
    expected = [(*chunk[:3], zlib.crc32(chunk[4]), chunk[3]) for chunk in chunks]
    assert_same_rows([row[:5] for row in packed_chunks], expected)
    lengths = get_validated_sequence_lengths(packed_chunks)
    assert max(lengths) == 2048 and np.mean(lengths) > 0.995 * 2048


def test_tournament_tree_first_fit_matches_linear_scan():
    lengths = random.Random(0).choices(range(1, 101), k=1_024)
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 100)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(zip(*packing.first_fit(lengths, 100))) == expected
    with pytest.raises(ValueError):
        packing.first_fit([101], 100)


def test_packing_depends_on_seed_but_not_partitioning(spark, definition):
    docs = make_corpus(spark, [(n, generate_text(n, n % 30)) for n in range(300)])
    chunks_df = packing.tokenize_and_chunk(
        docs, definition, end_id=1, capacity=64
    ).drop("ids")
    baseline, repartitioned, reseeded = (
        set(packing.pack_chunks(df, groups=5, capacity=64, seed=seed).collect())
        for df, seed in ((chunks_df, 0), (chunks_df.repartition(7), 0), (chunks_df, 1))
    )
    assert baseline == repartitioned != reseeded
    assert max(get_validated_sequence_lengths(baseline)) == 64


def test_pads_sequences_unless_length_is_power_of_two(spark, definition):
    docs = make_corpus(spark, [(1, "a" + " a" * 14), (2, "b" + " b" * 16)])
    packed_df = packing.pack_documents(docs, definition, end_id=1, capacity=20)
    sequences = packing.assemble_sequences(packed_df, pad_id=7, capacity=20).collect()
    actual = sorted(
        (s.doc_ids, s.padding, np.frombuffer(s.ids, TOKEN_DTYPE).tolist())
        for s in sequences
    )
    assert actual == [
        ([1], 0, [64, *[257] * 14, 1]),
        ([2], 2, [65, *[275] * 16, 1, 7, 7]),
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_on_edge_case_texts(spark, name):
    rng = random.Random(0)
    definition = read_tokenizer_file(spark, name)
    fragments = [
        *" \n\t\r\x1c\x85\xa0\u2003'sa1é.漢🙂\u0301",
        "  ",
        "'ll",
        "<|endoftext|>",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=12))) for n in range(2_000)]
    chunks_df = packing.tokenize_and_chunk(
        make_corpus(spark, rows), definition, end_id=1
    )
    assert_same_rows(chunks_df, expected_pieces(definition, rows))


def test_edge_case_rows(spark, definition):
    packed_chunks = packing.pack_documents(
        make_edge_case_corpus(spark), definition, end_id=1
    ).collect()
    assert_same_rows(
        [row[:5] for row in packed_chunks], expected_pieces(definition, EDGE_CASE_ROWS)
    )
    assert max(get_validated_sequence_lengths(packed_chunks)) == 2048


def test_empty_input(spark, definition):
    assert (
        collect_rows(
            packing.pack_documents(make_corpus(spark, []), definition, end_id=1)
        )
        == []
    )
