"""Equi-joins that handle data skew by salting hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    width_bucket,
)

from policybook.functions.logic import all_of, any_of
from policybook.operators.skew import (
    find_hot_groups,
    is_broadcastable,
    non_key_id_columns,
)

ID_RANGES = 64
_SALT = "_salt"
_JOIN_TYPES = ("left", "inner", "left_semi", "left_anti")


def skew_safe_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Return ``rows.join(table, on, how)``, handling skewed join keys in ``rows``.

    If ``table`` is small, it is broadcast and skew does not matter. Otherwise rows with hot keys
    are salted and the matching rows in ``table`` are replicated for each salt. Adaptive query
    execution is not enough: it does not split a skewed join when one side is an aggregation.

    ``null_safe`` lets null keys match each other. ``like`` is a DataFrame with a key distribution
    similar to ``rows`` that is cheaper to sample, usually the source table of ``rows``.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"unsupported join type {how!r}; choose from {_JOIN_TYPES}")
    keys = [on] if isinstance(on, str) else list(on)
    for key in keys:
        if rows.schema[key].dataType != table.schema[key].dataType:
            raise TypeError(f"{key} must have the same type on both sides of a lookup")
    join = join_null_safe if null_safe else type(rows).join

    if is_broadcastable(table):
        return join(rows, broadcast(table), keys, how)
    if how in ("left_semi", "left_anti"):
        table = table.select(*keys).distinct()
    hot_groups = find_hot_groups(rows if like is None else like, keys)
    if hot_groups is None:
        return join(rows, table, keys, how)

    # Unlike a random salt, both salts are deterministic across task retries. Exact duplicates differ
    # only by input partition, but salting on the partition id blocks predicate pushdown.
    if hot_groups.spread_by in rows.columns:
        row_salt = pmod(F.hash(hot_groups.spread_by), hot_groups.pieces)
    else:
        row_salt = pmod(
            F.hash(spark_partition_id(), *non_key_id_columns(rows, keys)),
            hot_groups.pieces,
        )
    salted_rows = rows.withColumn(_SALT, row_salt)
    salted_table = table.withColumn(
        _SALT, explode(sequence(lit(0), hot_groups.pieces - 1))
    )
    return join(salted_rows, salted_table, [*keys, _SALT], how).drop(_SALT)


def join_parents(
    rows: DataFrame,
    parents: DataFrame,
    key: str,
    *,
    like: DataFrame | None = None,
    parents_like: DataFrame | None = None,
    rows_aggregated: bool = False,
) -> DataFrame:
    """Left join to a parent table whose id should be unique but may be heavily duplicated.

    For hot keys in ``parents``, the join sides are swapped so that the parent rows are the ones
    distributed across tasks. ``parents_like`` must contain exactly the ids of ``parents``.
    Set ``rows_aggregated`` when ``rows`` has few rows per key and needs no salting.
    """
    parent_ids = parents if parents_like is None else parents_like
    hot_groups = find_hot_groups(parent_ids, [key])
    hot_parents = hot_groups and hot_groups.without_null_keys()

    def left_join(rows: DataFrame, parents: DataFrame) -> DataFrame:
        if rows_aggregated:
            return rows.join(parents, key, "left")
        return skew_safe_join(rows, parents, key, like=like)

    if hot_parents is None:
        return left_join(rows, parents)
    non_hot_df = left_join(
        rows.filter(~hot_parents.contains), parents.filter(~hot_parents.contains)
    )
    hot_df = skew_safe_join(
        parents.filter(hot_parents.contains),
        rows.filter(hot_parents.contains),
        key,
        "inner",
        like=parent_ids,
    )
    return non_hot_df.unionByName(hot_df)


def prune_by_batch_keys(batch: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """Filter ``table`` to the keys in ``batch`` if that avoids a full shuffle, else return it as is.

    A left join cannot broadcast its left side, so even a small batch would make Spark shuffle all
    of a large table. The broadcast semi join filters the table as it is read.
    """
    if is_broadcastable(table) or not is_broadcastable(batch):
        return table
    return join_null_safe(table, broadcast(batch.select(*keys)), keys, "left_semi")


def prune_by_id_ranges(batch: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Filter ``table`` to a few ranges of ``key`` that cover every id in ``batch``, including null.

    Unlike a join, range predicates are pushed down to the scan, where Parquet statistics skip
    non-matching row groups and pages. A small table, or one whose key is not a bigint id, is
    returned unchanged.
    """
    if dict(table.dtypes)[key] != "bigint" or is_broadcastable(table):
        return table
    id_col = col(key)
    bounds = [
        lit(bound).cast("double")
        for bound in batch.agg(F.min(id_col), F.max(id_col)).first()
    ]
    buckets = batch.groupBy(id_col.isNull(), width_bucket(id_col, *bounds, ID_RANGES))
    range_filters = [
        id_col.isNull() if is_null else id_col.between(low, high)
        for is_null, _, low, high in buckets.agg(F.min(id_col), F.max(id_col)).collect()
    ]
    return table.filter(any_of(range_filters))


def join_null_safe(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns of ``rows``."""
    aliases = {key: f"_other_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )
