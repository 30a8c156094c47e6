"""Test passage deduplication against a reference that checks every window and paragraph pair."""

import random
from collections.abc import Callable
from itertools import groupby

from policybook.llm.passage_dedup import deduplicate_passages
from policybook.llm.queries import passage_deduplication
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    replace_random_words,
    find_connected_components,
    links_by_comparing_all_pairs,
    links_by_counting_overlaps,
    make_edge_case_corpus,
    generate_text,
    load_sample_texts,
    shingles,
)
from tests.support import assert_same_rows, collect_rows


def get_deduplicated_words(
    texts: list[str],
    window_size: int,
    find_links: Callable = links_by_comparing_all_pairs,
) -> list[list[str]]:
    lines = [
        (doc_id, line.split())
        for doc_id, text in enumerate(texts)
        for line in text.split("\n")
    ]
    lines = [(doc_id, words) for doc_id, words in lines if words]
    component_ids = find_connected_components(
        find_links([shingles(words) for _, words in lines])
    )
    duplicate_line_ids = {
        line_id for line_id, root in enumerate(component_ids) if root != line_id
    }

    seen_windows, deduped_words = set(), []
    for doc_id, text in enumerate(texts):
        words = text.split()
        drop_mask = [
            n in duplicate_line_ids
            for n, (line_doc_id, line) in enumerate(lines)
            if line_doc_id == doc_id
            for _ in line
        ]
        for start in range(len(words) - window_size + 1):
            if (window := tuple(words[start : start + window_size])) in seen_windows:
                drop_mask[start : start + window_size] = [True] * window_size
            seen_windows.add(window)
        runs = [list(run) for _, run in groupby(drop_mask)]
        drop_mask = [
            is_duplicate and len(run) >= window_size
            for run in runs
            for is_duplicate in run
        ]
        deduped_words.append(
            [word for word, is_dropped in zip(words, drop_mask) if not is_dropped]
        )
    return deduped_words


def test_removes_similar_paragraphs_and_embedded_passages(large):
    rng = random.Random(0)

    def make_passage(seed: int) -> str:
        shared_seed = rng.randrange(8)
        passage = generate_text(
            shared_seed, [49, 50, 51, 70, 90, 90, 120, 200][shared_seed]
        )
        return rng.choice(
            [
                passage,
                replace_random_words(passage, seed),
                generate_text(1_000 + seed, rng.randrange(70)),
            ]
        )

    texts = [
        "".join(
            make_passage(10 * doc_id + n) + rng.choice([" ", "\n", "\n", "\t\n\n"])
            for n in range(4)
        )
        for doc_id in range(80)
    ] + ["again " * 300]
    rows = sorted(deduplicate_passages(make_corpus(large, enumerate(texts))).collect())
    assert [row.text.split() for row in rows] == get_deduplicated_words(texts, 50)
    for row, text in zip(rows, texts):
        assert row.n_removed_words == len(text.split()) - len(row.text.split())
        for start, end in reversed(row.removed_spans):
            text = text[:start] + text[end:]
        assert text == row.text


def test_removed_words_match_exact_search_on_sample(spark, sample):
    texts = list(load_sample_texts(sample).values())
    rows = sorted(passage_deduplication(spark, sample).collect())
    assert any(row.n_removed_words for row in rows)
    expected_words = get_deduplicated_words(texts, 50, links_by_counting_overlaps)
    for row, words in zip(rows, expected_words, strict=True):
        assert row.text.split() == words


def test_removal_preserves_layout_and_references_retained_paragraph(spark):
    passage, (text_a, text_b, text_c) = generate_text(1, 90), (
        generate_text(seed, 30) for seed in (2, 3, 4)
    )
    texts = [
        f"title\n{passage}",
        f"before\n{replace_random_words(passage, 0)}\nafter",
        f"{text_a} {passage}\n\n{text_b} {passage} {text_c} {passage}",
    ]
    deduped_df = deduplicate_passages(make_corpus(spark, enumerate(texts)))
    assert_same_rows(
        deduped_df.select("doc_id", "text", "removed_paragraphs"),
        [
            (0, texts[0], []),
            (1, "before\nafter", [(1, 0, 1)]),
            (2, f"{text_a}\n\n{text_b} {text_c}", []),
        ],
    )


def test_removes_edited_passage_of_short_paragraphs(spark):
    text_a = generate_text(1, 31)
    text_b = generate_text(2, 26)
    text_c = generate_text(3, 10)
    # Edit word 32 so that no 50-word window matches exactly.
    edited_b = f"changed {text_b.partition(' ')[2]}"
    texts = [
        f"{text_a}\n{text_b}\n{text_c}",
        f"{text_a}\n\n{edited_b}\n{text_c}\nown words\n{text_c}",
    ]
    deduped_df = deduplicate_passages(make_corpus(spark, enumerate(texts)))
    assert_same_rows(
        deduped_df.select("doc_id", "text", "n_removed_words", "removed_paragraphs"),
        [
            (0, texts[0], 0, []),
            (1, f"own words\n{text_c}", 67, [(0, 0, 0), (2, 0, 1), (3, 0, 2)]),
        ],
    )


def test_min_length_applies_to_adjacent_paragraphs_and_windows_combined(spark):
    text_30, text_20, text_19, shared_passage = (
        generate_text(n, n) for n in (30, 20, 19, 50)
    )
    unique_text = generate_text(1, 40)
    texts = [
        f"{text_30}\n{generate_text(2, 40)} {shared_passage} end\n{text_20}\n{text_19}",
        f"{text_30}\n{text_19}",
        f"{text_30}\n{text_20}",
        f"{unique_text} {shared_passage}\n{text_19}",
    ]
    deduped_df = deduplicate_passages(make_corpus(spark, enumerate(texts)))
    assert_same_rows(
        deduped_df.select("doc_id", "text", "n_removed_words", "removed_paragraphs"),
        [
            (0, texts[0], 0, []),
            (1, texts[1], 0, []),
            (2, "", 50, [(0, 0, 0), (1, 0, 2)]),
            (3, unique_text, 69, [(1, 0, 3)]),
        ],
    )


def test_edge_case_rows_are_unchanged(spark):
    expected = [(*row, 0, [], []) for row in EDGE_CASE_ROWS]
    assert_same_rows(deduplicate_passages(make_edge_case_corpus(spark)), expected)


def test_empty_input(spark):
    assert collect_rows(deduplicate_passages(make_corpus(spark, []))) == []
