"""Entity resolution: find customer ids that belong to the same person.

Two rows match if they have the same state, their ages differ by at most one, and their normalised
names (lower case, no spaces) have an edit distance of at most one. To avoid pairwise comparison,
each name is expanded into the single-wildcard patterns it matches (``ann`` matches ``?nn``,
``a?n`` and ``an?``, and with an insertion ``?ann``, ``a?nn`` and so on). Two names are within
one edit if and only if they share a pattern.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lag,
    least,
    left,
    lit,
    lower,
    replace,
    sequence,
    sqrt,
    substr,
    when,
    xxhash64,
)

from policybook.operators.components import connected_components
from policybook.operators.joins import skew_safe_join
from policybook.operators.skew import materialize_unless_small
from policybook.operators.windows import next_row, ordered_window, previous_row

MIN_SEGMENTS = 3


def find_duplicate_groups(customers: DataFrame) -> DataFrame:
    """Return each customer id with the minimum id and size of its group of transitive matches."""
    customer_ids = customers.select("customer_id").dropna()
    components = materialize_unless_small(
        connected_components(find_matching_id_pairs(customers))
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    assignments = skew_safe_join(
        components, groups, "component", "inner"
    ).withColumnRenamed("node", "customer_id")
    return (
        customer_ids.distinct()
        .join(assignments, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("group_id", "customer_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def find_matching_id_pairs(customers: DataFrame) -> DataFrame:
    """Return a subset of the matching id pairs that yields the same connected components."""
    match_keys = ["state_code", "age", "name"]
    normalized_name = replace(lower("customer_name"), lit(" "), lit(""))
    records = customers.select(
        "customer_id", "state_code", "age", normalized_name.alias("name")
    )
    records = records.dropna().filter(col("name") != "")

    # Link exact duplicates to their minimum id, so fuzzy matching treats them as one record.
    deduplicated = materialize_unless_small(
        records.groupBy(*match_keys).agg(F.min("customer_id").alias("other_id"))
    )
    exact_matches = skew_safe_join(records, deduplicated, match_keys, "inner").select(
        "customer_id", "other_id"
    )

    # Rows that share a pattern have matching names, so linking each to the previous row by age
    # is enough. A pattern has at most one row per age and character.
    age_window = Window.partitionBy("pattern", "pattern_check").orderBy(
        "age", "other_id"
    )
    previous_match_id = when(
        _is_age_within_one_year(lag("age").over(age_window)),
        lag("other_id").over(age_window),
    )
    patterns = _wildcard_patterns(_candidate_name_segments(deduplicated))
    fuzzy_matches = patterns.select(previous_match_id.alias("customer_id"), "other_id")
    return exact_matches.unionByName(fuzzy_matches)


def _candidate_name_segments(customers: DataFrame) -> DataFrame:
    """Return the segments of each name in which it could differ from a matching name.

    Pattern positions are split into a few segments. A pattern with its wildcard in a segment can
    only match a record of similar age with the same blocking key (``context``): the state and the
    text outside that segment. Most segments have no such candidate and are pruned before pattern
    generation. Hashing the key to 128 bits once per segment also avoids a cost quadratic in the
    name length.
    """
    insertions = col("extra")
    length = col("length")
    start = col("piece_start")
    segment_length = ceil(length / greatest(lit(MIN_SEGMENTS), sqrt(length) / 2)).cast(
        "int"
    )
    num_positions = least(segment_length, length - start + 1)
    blocking_key = (
        "state_code",
        length,
        left("name", start - 1),
        substr("name", start + num_positions - insertions),
    )
    segments = (
        customers.withColumn("extra", explode(lit([0, 1])))
        .withColumn("length", F.length("name") + insertions)
        .withColumn("piece_start", explode(sequence(lit(1), length, segment_length)))
        .select(
            xxhash64(lit(1), *blocking_key).alias("context"),
            xxhash64(lit(2), *blocking_key).alias("context_check"),
            substr("name", start, num_positions - insertions).alias("piece"),
            "extra",
            "age",
            "other_id",
        )
    )
    neighbours = {"younger": previous_row("age"), "older": next_row("age")}
    return ordered_window(
        segments, ["context", "context_check"], ["age", "piece"], neighbours
    ).filter(
        _is_age_within_one_year(col("younger.age"))
        | _is_age_within_one_year(col("older.age"))
    )


def _wildcard_patterns(segments: DataFrame) -> DataFrame:
    """Explode each segment into one hashed pattern per wildcard position."""
    position = col("wildcard_at")
    insertions = col("extra")
    prefix_and_suffix = (
        left("piece", position - 1),
        substr("piece", position + 1 - insertions),
    )
    positions = sequence(lit(1), F.length("piece") + insertions)
    return segments.withColumn("wildcard_at", explode(positions)).select(
        xxhash64("context", *prefix_and_suffix).alias("pattern"),
        xxhash64("context_check", *prefix_and_suffix).alias("pattern_check"),
        "age",
        "other_id",
    )


def _is_age_within_one_year(other_age: Column) -> Column:
    return F.abs(col("age").cast("bigint") - other_age) <= 1
