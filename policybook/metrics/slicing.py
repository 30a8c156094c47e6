"""Query metrics by dimension.

Each model in a query contributes partial aggregates. These are unioned rather than joined, so a
single group-by aligns the metrics of both models, and a metric is null where its model has no rows.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    grouping,
    grouping_id,
    lit,
    when,
)

from policybook.functions.dates import period_start
from policybook.functions.logic import all_of, any_of
from policybook.metrics.definitions import (
    POLICY_MODEL,
    Dimension,
    Metric,
    MetricRequestError,
    SemanticModel,
    get_basic_dimensions,
    find_dimension,
    find_metric,
)
from policybook.operators.frames import (
    alias_columns,
    explode_records,
    sum_by,
    sum_columns,
    union_all,
)
from policybook.operators.joins import join_parents
from policybook.plans.marts import CUSTOMER_ATTRIBUTES, Marts

Filters = Mapping[str, Callable[[Column], Column]]


def query_metrics(
    marts: Marts,
    metrics: Sequence[str],
    group_by: Sequence[str] = (),
    where: Filters | None = None,
) -> DataFrame:
    """Compute metrics grouped by the given dimensions, or grand totals if there are none.

    An entity such as ``customer`` can also be used as a dimension and resolves to its ID column.
    ``where`` maps dimension names to predicates, for example
    ``{"policy__state_code": lambda state: state.isin("CA", "NY")}``. The result has one column per
    dimension, without its entity prefix, followed by one per metric.
    """
    definitions = _resolve_metrics(metrics)
    partials_df = _partial_sums(marts, definitions, group_by, where)
    totals_df = partials_df.groupBy(*group_by).agg(
        *sum_columns(_measure_columns(definitions))
    )
    if not group_by:
        counts = [
            m.name
            for metric in definitions
            for m in metric.measures
            if m.kind == "count"
        ]
        totals_df = totals_df.fillna(0, subset=counts)
    return totals_df.select(
        *map(_strip_entity_prefix, group_by), *_metric_columns(definitions)
    )


def query_cube(
    marts: Marts, metrics: Sequence[str], dimensions: Sequence[str]
) -> DataFrame:
    """Compute metrics for every subset of the dimensions, from the finest grain to the grand total.

    ``rolled_up`` is the grouping ID: one bit per dimension, most significant first, set when the
    row is aggregated over that dimension. Rows are pre-aggregated to the finest grain first, so
    the cube expands only those aggregates.
    """
    definitions = _resolve_metrics(metrics)
    agg_exprs = sum_columns(_measure_columns(definitions))
    base_df = (
        _partial_sums(marts, definitions, dimensions)
        .groupBy(*dimensions)
        .agg(*agg_exprs)
    )
    return (
        base_df.cube(*dimensions)
        .agg(grouping_id().cast("int").alias("rolled_up"), *agg_exprs)
        .select(
            "rolled_up",
            *map(_strip_entity_prefix, dimensions),
            *_metric_columns(definitions)
        )
    )


def query_by_each_dimension(
    marts: Marts, metrics: Sequence[str], dimensions: Sequence[str]
) -> DataFrame:
    """Compute metrics by each dimension separately, in a single pass over the data.

    Rows are keyed by ``dimension`` and ``dimension_value``, which is cast to string.
    """
    definitions = _resolve_metrics(metrics)
    totals_df = _aggregate_by_each_dimension(marts, definitions, dimensions)
    return totals_df.select(
        "dimension", "dimension_value", *_metric_columns(definitions)
    )


def compute_metric_requests(
    marts: Marts, requests: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute a batch of (metric, dimension) requests as a single long-format DataFrame.

    Requests with the same join path through the marts share one pass over the data.
    """
    if not requests:
        raise MetricRequestError("there are no requests to answer")
    requests_by_path: dict[
        tuple[SemanticModel, SemanticModel], dict[Metric, list[str]]
    ] = {}
    for metric_name, dimension in dict.fromkeys(requests):
        metric = find_metric(metric_name)
        join_path = (metric.model, find_dimension(metric.model, dimension).model)
        requests_by_path.setdefault(join_path, {}).setdefault(metric, []).append(
            dimension
        )

    def compute_batch(dimensions_by_metric: Mapping[Metric, list[str]]) -> DataFrame:
        dimensions = _unique(
            name for names in dimensions_by_metric.values() for name in names
        )
        metric_records = explode_records(
            {
                "metric": metric.name,
                "metric_value": metric.value().cast("double"),
                "is_answer": col("dimension").isin(names) & _has_rows(metric),
            }
            for metric, names in dimensions_by_metric.items()
        )
        totals_df = _aggregate_by_each_dimension(
            marts, list(dimensions_by_metric), dimensions
        )
        return totals_df.select("dimension", "dimension_value", metric_records).filter(
            "is_answer"
        )

    return union_all(map(compute_batch, requests_by_path.values())).select(
        "metric", "dimension", "dimension_value", "metric_value"
    )


def list_metric_requests(metrics: Sequence[str]) -> list[tuple[str, str]]:
    """Return a (metric, dimension) pair for every basic dimension that each metric supports."""
    return [
        (m, name)
        for m in metrics
        for name in get_basic_dimensions(find_metric(m).model)
    ]


def _aggregate_by_each_dimension(
    marts: Marts, metrics: Sequence[Metric], dimensions: Sequence[str]
) -> DataFrame:
    partials_df = _partial_sums(marts, metrics, dimensions)
    dimension_name = coalesce(*[when(grouping(name) == 0, name) for name in dimensions])
    dimension_value = coalesce(*[col(name).cast("string") for name in dimensions])
    return (
        partials_df.groupingSets([[name] for name in dimensions], *dimensions)
        .agg(dimension_name.alias("dimension"), *sum_columns(_measure_columns(metrics)))
        .withColumn("dimension_value", dimension_value)
    )


def _partial_sums(
    marts: Marts,
    metrics: Sequence[Metric],
    dimensions: Sequence[str],
    where: Filters | None = None,
) -> DataFrame:
    """Return dimension values and additive measures that sum correctly under any grouping."""
    where = where or {}
    # Resolve all names first so that an invalid request fails before any data is read.
    names = [*dimensions, *where]
    resolved = {
        m.model: {name: find_dimension(m.model, name) for name in names}
        for m in metrics
    }
    model_dfs = []
    for model, model_dimensions in resolved.items():
        model_metrics = [metric for metric in metrics if metric.model is model]
        pushdown_filter = all_of(
            pred(_dimension_column(model_dimensions[name]))
            for name, pred in where.items()
            if _is_local_dimension(model_dimensions[name], model)
        )
        df = _aggregate_model_rows(
            marts,
            model,
            model_metrics,
            list(model_dimensions.values()),
            pushdown_filter,
        )
        for name, dimension in model_dimensions.items():
            df = _with_dimension(df, name, dimension, marts)
        model_dfs.append(df.select(*model_dimensions, *_measure_columns(model_metrics)))
    return union_all(model_dfs).filter(
        all_of(pred(col(name)) for name, pred in where.items())
    )


def _aggregate_model_rows(
    marts: Marts,
    model: SemanticModel,
    metrics: Sequence[Metric],
    dimensions: Sequence[Dimension],
    condition: Column,
) -> DataFrame:
    measures = _measure_columns(metrics)
    row_filter = condition & any_of(
        col(m.only_if) if m.only_if else lit(True) for m in metrics
    )
    local_cols = _unique(d.column for d in dimensions if d.model is model)
    policy_cols = _unique(d.column for d in dimensions if d.model is not model)

    if model is POLICY_MODEL:
        inputs = [
            c
            for metric in metrics
            for measure in metric.measures
            for c in measure.columns
        ]
        summary_df = marts.policy_summary(
            *_unique([*local_cols, *inputs]), where=row_filter
        )
        return summary_df.select(*local_cols, *alias_columns(measures))
    if not policy_cols and "customer_id" not in local_cols:
        weighted = {name: value * col("copies") for name, value in measures.items()}
        return marts.weighted("fct_claims", row_filter).select(
            *local_cols, *alias_columns(weighted)
        )

    group_cols = [column for column in local_cols if column != "policy_id"]
    if "customer_id" in group_cols:
        totals_df = sum_by(
            marts.table("fct_claims", row_filter), ["policy_id", *group_cols], measures
        )
    else:
        totals_df = marts.per_policy("fct_claims", measures, group_cols, row_filter)
    if not policy_cols:
        return totals_df
    return join_parents(
        totals_df,
        marts.policy_summary("policy_id", *policy_cols),
        "policy_id",
        parents_like=marts.table("fct_policies"),
        rows_aggregated=True,
    )


def _is_local_dimension(dimension: Dimension, model: SemanticModel) -> bool:
    joined_cols = CUSTOMER_ATTRIBUTES if model is POLICY_MODEL else ("customer_id",)
    is_local = dimension.model is model and dimension.column not in joined_cols
    return is_local and not dimension.calendar_attribute


def _dimension_column(dimension: Dimension) -> Column:
    value = col(dimension.column)
    return period_start(value, dimension.grain) if dimension.grain else value


def _with_dimension(
    df: DataFrame, name: str, dimension: Dimension, marts: Marts
) -> DataFrame:
    if dimension.calendar_attribute:
        # Left join so that rows with dates outside the calendar are kept, with a null attribute.
        calendar_df = marts.table("dim_dates").select(
            col("date_day").alias(dimension.column),
            col(dimension.calendar_attribute).alias(name),
        )
        return df.join(broadcast(calendar_df), dimension.column, "left")
    return df.withColumn(name, _dimension_column(dimension))


def _resolve_metrics(metrics: Sequence[str]) -> list[Metric]:
    if not metrics:
        raise MetricRequestError("name at least one metric")
    return [find_metric(name) for name in _unique(metrics)]


def _measure_columns(metrics: Sequence[Metric]) -> dict[str, Column]:
    return {
        m.name: m.per_row()
        for m in _unique(m for metric in metrics for m in metric.measures)
    }


def _metric_columns(metrics: Sequence[Metric]) -> list[Column]:
    return [metric.value().alias(metric.name) for metric in metrics]


def _has_rows(metric: Metric) -> Column:
    """Check if any row in a group passed the metric's filter; a count is null only if none did."""
    counts = [m.name for m in metric.measures if m.only_if and m.kind == "count"]
    return all_of(col(name).isNotNull() for name in counts)


def _strip_entity_prefix(dimension: str) -> Column:
    return col(dimension).alias(
        dimension.removeprefix("policy__").removeprefix("claim__")
    )


def _unique(items: Iterable) -> list:
    return list(dict.fromkeys(items))
