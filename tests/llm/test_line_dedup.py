"""Test fuzzy line deduplication against an exact all-pairs comparison."""

import random
import string

import pyarrow as pa
from pyspark.sql.functions import explode, lit

from policybook.llm.line_dedup import (
    LINE_SIMILARITY,
    deduplicate_lines,
    drop_duplicate_lines,
)
from policybook.llm.queries import line_deduplication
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
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def test_keeps_first_line_of_each_component(large):
    rng = random.Random(0)
    lines = [
        replace_random_words(generate_text(rng.randrange(12), 20), n, rng.randrange(4))
        for n in range(200)
    ]
    lines += [generate_text(50 + n, 8) for n in range(60)] + ["ok"] * 40
    rng.shuffle(lines)
    component_ids = find_connected_components(
        links_by_comparing_all_pairs(list(map(shingles, lines)))
    )

    expected, docs = [], []
    for doc_id in range(len(lines) // 5):
        line_ids = range(5 * doc_id, 5 * doc_id + 5)
        docs.append((doc_id, "\n".join(lines[n] for n in line_ids)))
        removed = [
            (n % 5, *divmod(component_ids[n], 5))
            for n in line_ids
            if component_ids[n] != n
        ]
        text = "\n".join(lines[n] for n in line_ids if component_ids[n] == n)
        expected.append((doc_id, text, len(removed), removed))
    assert_same_rows(deduplicate_lines(make_corpus(large, docs)), expected)


def test_removed_lines_match_exact_search_on_sample(spark, sample):
    lines = {
        (doc_id, line_number): trimmed
        for doc_id, text in load_sample_texts(sample).items()
        for line_number, line in enumerate(text.split("\n"))
        if (trimmed := line.strip(string.whitespace))
    }
    texts = list(lines.values())
    exact_links = links_by_counting_overlaps(list(map(shingles, texts)))
    bands = LINE_SIMILARITY.band_hashes(pa.array(texts))
    lsh_links = [
        [j for j in links if (bands[i] == bands[j]).any()]
        for i, links in enumerate(exact_links)
    ]

    def count_distinct_text_pairs(links: list[list[int]]) -> int:
        pairs = {
            (text, texts[j])
            for text, neighbours in zip(texts, links)
            for j in neighbours
        }
        return sum(left < right for left, right in pairs)

    assert (
        count_distinct_text_pairs(lsh_links) / count_distinct_text_pairs(exact_links)
        >= LINE_SIMILARITY.recall
    )
    component_ids = find_connected_components(exact_links)
    removed_df = line_deduplication(spark, sample).select(
        "doc_id", explode("removed_lines.line")
    )
    assert_same_rows(
        removed_df,
        [line_key for n, line_key in enumerate(lines) if component_ids[n] != n],
    )


def test_keeps_blank_lines_and_drops_emptied_documents(spark):
    long_line = generate_text(1, 20_000)
    rows = [
        (1, f"Subscribe to our newsletter today\n\n{long_line}"),
        (
            2,
            f"Own words\n\n  Subscribe to our newsletter today!\r\n{replace_random_words(long_line, 0, 99)}\n",
        ),
        (3, "Subscribe to our newsletter today\n"),
        (4, "\n"),
        (5, None),
    ]
    docs = with_conflicting_columns(make_corpus(spark, rows)).withColumn(
        "n_chars", lit(-1).cast("long")
    )
    deduped_df = drop_duplicate_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = [(*rows[0], -1), (2, "Own words\n\n", 11), (4, "\n", -1), (5, None, -1)]
    assert_same_rows(deduped_df.select("doc_id", "text", "n_chars"), expected)


def test_edge_case_rows_are_unchanged(spark):
    assert_same_rows(
        deduplicate_lines(make_edge_case_corpus(spark)),
        [(*row, 0, []) for row in EDGE_CASE_ROWS],
    )


def test_empty_input(spark):
    assert collect_rows(deduplicate_lines(make_corpus(spark, []))) == []
