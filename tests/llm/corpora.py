"""Small test corpora and helpers. All texts defined here are synthetic."""

import random
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that collide with columns the operators create.
CONFLICTING_COLUMN_NAMES = (
    "row variant digest key first size links root score ids host kept names kind value lines count "
    "paragraphs windows cut sequence_id offset length start spans Class_Id"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic random words. Different seeds produce dissimilar texts."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzéß"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int = 1) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = generate_text(rng.getrandbits(40), 1)
    return " ".join(words)


LONG_TEXT = "\n".join(generate_text(9_000 + line, 100) for line in range(400))
REPEATED_TEXT = generate_text(8_000, 60)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, LONG_TEXT),
    (5, REPEATED_TEXT),
    (5, REPEATED_TEXT),
    (5, "another text under the same id"),
    (None, "a text without an id"),
    (None, None),
    (-(2**63), "\0 🙂 \u0301 12"),
]


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with at most three partitions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns with conflicting names, a null column and a column with a dot in its name."""
    extra_columns = {
        name: lit("extra") for name in (*CONFLICTING_COLUMN_NAMES, "dotted.name")
    }
    return docs.withColumns(extra_columns | {"source": lit(None).cast("string")})


def make_edge_case_corpus(spark: SparkSession) -> DataFrame:
    """Create a corpus of edge cases.

    Covers null, empty, blank and very long texts, null and duplicate ids, and conflicting columns.
    """
    return with_conflicting_columns(make_corpus(spark, EDGE_CASE_ROWS))


def load_sample_texts(source: str) -> dict[int, str]:
    """Load the document texts in ``source``, keyed and sorted by ``doc_id``."""
    table = pq.read_table(f"{source}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def links_by_comparing_all_pairs(sets: Sequence[set[Hashable]]) -> list[list[int]]:
    """Build an adjacency list of sets with Jaccard similarity >= 0.8 by brute force."""
    return [
        [j for j, b in enumerate(sets) if i != j and 5 * len(a & b) >= 4 * len(a | b)]
        for i, a in enumerate(sets)
    ]


def links_by_counting_overlaps(sets: Sequence[set[Hashable]]) -> list[list[int]]:
    """Build an adjacency list of sets with Jaccard similarity >= 0.8 using an inverted index.

    This is exact, and fast enough for thousands of sets.
    """
    postings = defaultdict(list)
    for set_id, elements in enumerate(sets):
        for element in elements:
            postings[element].append(set_id)
    postings = {element: np.array(set_ids) for element, set_ids in postings.items()}
    sizes, links = np.array(list(map(len, sets))), []
    for set_id, elements in enumerate(sets):
        overlaps = np.bincount(
            np.concatenate([postings[e] for e in elements]), minlength=len(sets)
        )
        neighbours = np.flatnonzero(
            5 * overlaps >= 4 * (sizes + len(elements) - overlaps)
        )
        links.append(neighbours[neighbours != set_id].tolist())
    return links


def find_connected_components(links: Sequence[Sequence[int]]) -> list[int]:
    """Label each node with the smallest node id in its connected component."""
    component_ids: dict[int, int] = {}
    for start in range(len(links)):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += links[node]
    return [component_ids[node] for node in range(len(links))]


def shingles(units: Sequence[str], width: int = 5) -> set[tuple[str, ...]]:
    return {tuple(units[i : i + width]) for i in range(max(len(units) - width + 1, 1))}
