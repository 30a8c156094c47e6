"""Test that chance LSH band collisions are not shuffled or compared, and no true match is lost."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from policybook.llm import banding, similarity
from policybook.llm.line_dedup import LINE_SIMILARITY, deduplicate_lines
from policybook.llm.minhash import CharacterShingles, Similarity, WordShingles
from policybook.sources.scratch import shared_folder, temporary_table
from tests.llm.corpora import (
    make_corpus,
    links_by_comparing_all_pairs,
    generate_text,
    shingles,
)
from tests.support import collect_rows


def make_lines_with_shared_prefix(count: int) -> list[str]:
    """Generate lines sharing about a quarter of their shingles, to cause many band collisions."""
    rng = random.Random(0)
    prefix = random.Random(1).randbytes(24).hex()
    return [f"{prefix} {rng.randbytes(36).hex()}" for _ in range(count)]


def spy_on_step(monkeypatch, name: str) -> list:
    """Patch a step of ``cluster_by_similarity`` and return a list that records its results."""
    results = []
    original_step = getattr(similarity, name)

    def spy(*args, **kwargs):
        results.append(original_step(*args, **kwargs))
        return results[-1]

    monkeypatch.setattr(similarity, name, spy)
    return results


def test_chance_band_collisions_are_not_candidates(spark, monkeypatch):
    lines = make_lines_with_shared_prefix(4_000)
    _, bucket_sizes = np.unique(
        LINE_SIMILARITY.band_hashes(pa.array(lines)), return_counts=True
    )
    assert bucket_sizes[bucket_sizes > 1].sum() > 30

    candidates = spy_on_step(monkeypatch, "_candidates")
    deduped_df = deduplicate_lines(
        make_corpus(spark, enumerate([*lines, f"{lines[7]}!"]))
    )
    assert collect_rows(deduped_df.filter("n_removed_lines > 0"), "doc_id") == [
        (4_000,)
    ]
    assert candidates[0].count() < 10


@pytest.mark.parametrize("shingler", [WordShingles(), CharacterShingles()])
@pytest.mark.parametrize("lengths", [(54, 44), (9, 8)])
def test_sketch_filter_keeps_pairs_at_threshold(shingler, lengths):
    def truncate(text: str, length: int) -> str:
        return (
            " ".join(text.split()[:length])
            if shingler == WordShingles()
            else text[:length]
        )

    config = Similarity(shingler)
    texts = [generate_text(seed, 54) for seed in range(3_000)]
    pairs = [pa.array([truncate(text, length) for text in texts]) for length in lengths]
    longer, shorter = (config.sketches_of(config.signatures(side)) for side in pairs)
    distances = np.bitwise_count((longer ^ shorter).view(np.uint64)).sum(axis=0)
    distances = distances[config.jaccard(*pairs) == 0.8]
    assert distances.mean() == pytest.approx(12.8, rel=0.05)
    assert distances.max() <= config.sketch_tolerance < 40


def test_finds_all_buckets_with_multiple_passes_and_large_clusters(spark, monkeypatch):
    monkeypatch.setattr(banding, "ENTRIES_PER_PASS", 100)
    others = make_lines_with_shared_prefix(40)
    cluster = [f"{generate_text(1, 30)} {number}" for number in range(81)]
    # The last cluster member is in a different partition from the rest of its cluster.
    lines = [
        *cluster[:80],
        *others,
        *(f"{line} and more" for line in others[1:]),
        cluster[80],
    ]
    texts_df = spark.createDataFrame(
        spark.sparkContext.parallelize(enumerate(lines), 2)
    )
    buckets_df = banding.find_candidate_buckets(
        texts_df.toDF("key", "text"), LINE_SIMILARITY, len(lines)
    )
    buckets = [set() for _ in lines]
    for key, bucket in collect_rows(buckets_df, "key", "bucket"):
        buckets[key].add(bucket)

    bands = LINE_SIMILARITY.band_hashes(pa.array(lines))
    for i, links in enumerate(links_by_comparing_all_pairs(list(map(shingles, lines)))):
        for j in links:
            assert len(buckets[i] & buckets[j]) == (bands[i] == bands[j]).sum() > 0


def test_temporary_table_is_deleted_on_exit(spark):
    with temporary_table(spark.range(3)) as table:
        table_dir = Path(shared_folder(spark), table.inputFiles()[0].split("/")[-3])
        assert table.count() == 3 and table_dir.exists()
    assert not table_dir.exists()
