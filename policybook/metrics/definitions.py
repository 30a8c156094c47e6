"""Definitions of the eight metrics and the dimensions they can be sliced by.

Every metric is a sum over rows or a ratio of two sums. Sums can be pre-aggregated at any grain,
so a ratio is always computed from a group's totals and never by averaging finer-grained ratios.
"""

from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from policybook.functions.dates import TIME_GRAINS
from policybook.functions.money import MONEY_TOTAL_TYPE, safe_divide
from policybook.plans.calendar import CALENDAR_ATTRIBUTES

METRIC_TIME = "metric_time"


class MetricRequestError(ValueError):
    """Raised for an unknown metric or dimension, or a slice that would give incorrect totals."""


@dataclass(frozen=True)
class SemanticModel:
    """The entities and dimensions of a mart. The first of ``dates`` is the default time dimension.

    ``related`` lists the other entities that its rows reference by foreign key.
    """

    entity: str
    related: tuple[str, ...]
    categories: tuple[str, ...]
    dates: tuple[str, ...]
    parent: "SemanticModel | None" = None


@dataclass(frozen=True)
class Dimension:
    """A model column, with an optional time grain or calendar attribute for date columns."""

    model: SemanticModel
    column: str
    grain: str | None = None
    calendar_attribute: str | None = None


@dataclass(frozen=True)
class Measure:
    """An additive measure: the sum of ``column``, or the count of its non-null or true values.

    Rows where the ``only_if`` flag is false contribute null rather than 0.
    """

    kind: Literal["sum", "count", "count_true"]
    column: str
    only_if: str | None = None

    @property
    def name(self) -> str:
        return "_".join(filter(None, (self.kind, self.column, self.only_if)))

    @property
    def columns(self) -> list[str]:
        return [self.column, self.only_if] if self.only_if else [self.column]

    def per_row(self) -> Column:
        value = col(self.column)
        if self.kind != "sum":
            value = (value.isNotNull() if self.kind == "count" else value).cast("int")
        return when(col(self.only_if), value) if self.only_if else value


@dataclass(frozen=True)
class Metric:
    """A metric defined as the total of ``measure``, optionally divided by the total of ``per``."""

    name: str
    description: str
    model: SemanticModel
    measure: Measure
    per: Measure | None = None

    @property
    def only_if(self) -> str | None:
        """The boolean column that filters the metric's input rows, if any."""
        return self.measure.only_if

    @property
    def measures(self) -> list[Measure]:
        return [self.measure, self.per] if self.per else [self.measure]

    def value(self) -> Column:
        """Return the metric expression over its aggregated measure columns."""
        if self.per:
            return safe_divide(self.measure.name, self.per.name)
        data_type = MONEY_TOTAL_TYPE if self.measure.kind == "sum" else "bigint"
        return col(self.measure.name).cast(data_type)


POLICY_MODEL = SemanticModel(
    entity="policy",
    related=("customer",),
    categories=(
        "policy_type",
        "policy_status",
        "is_active_policy",
        "state_code",
        "customer_segment",
        "age_band",
    ),
    dates=("policy_start_date",),
)

CLAIM_MODEL = SemanticModel(
    entity="claim",
    related=("policy", "customer"),
    categories=("claim_category", "claim_status", "is_settled_claim"),
    dates=("claim_date", "settlement_date"),
    parent=POLICY_MODEL,
)

_PREMIUM = Measure("sum", "annual_premium_amount")
_PAYOUTS = Measure("sum", "total_settlement_paid")

METRICS = {
    metric.name: metric
    for metric in (
        Metric(
            "policy_count",
            "Policies of any status.",
            POLICY_MODEL,
            Measure("count", "policy_id"),
        ),
        Metric(
            "active_policies",
            "Policies whose status is Active.",
            POLICY_MODEL,
            Measure("count", "policy_id", only_if="is_active_policy"),
        ),
        Metric(
            "claim_count",
            "Claims of any status, with or without a known policy.",
            CLAIM_MODEL,
            Measure("count", "claim_id"),
        ),
        Metric(
            "settled_claims",
            "Claims whose status is Settled.",
            CLAIM_MODEL,
            Measure("count_true", "is_settled_claim"),
        ),
        Metric(
            "total_annual_premium",
            "Yearly premium as written on the policies, whether or not it was collected.",
            POLICY_MODEL,
            _PREMIUM,
        ),
        Metric(
            "total_settlement_amount",
            "Payouts on settled claims. Over time they are dated by their policy's start.",
            POLICY_MODEL,
            _PAYOUTS,
        ),
        Metric(
            "average_time_to_claim_settlement",
            "Mean of the recorded days to settlement, over settled claims.",
            CLAIM_MODEL,
            Measure("sum", "days_to_settlement", only_if="is_settled_claim"),
            per=Measure("count", "days_to_settlement", only_if="is_settled_claim"),
        ),
        Metric(
            "loss_ratio",
            "Payouts of all years for each dollar of written yearly premium.",
            POLICY_MODEL,
            _PAYOUTS,
            per=_PREMIUM,
        ),
    )
}


def find_metric(name: str) -> Metric:
    """Look up a metric by name."""
    if name not in METRICS:
        raise MetricRequestError(
            f"unknown metric {name!r}; choose from {list(METRICS)}"
        )
    return METRICS[name]


def get_basic_dimensions(model: SemanticModel) -> dict[str, Dimension]:
    """Return the column dimensions of a model and its parent, keyed by ``<entity>__<column>``."""
    dims = {
        f"{model.entity}__{c}": Dimension(model, c)
        for c in (*model.categories, *model.dates)
    }
    return dims | (get_basic_dimensions(model.parent) if model.parent else {})


def get_entity_dimensions(model: SemanticModel) -> dict[str, Dimension]:
    """Return a model's ID columns as dimensions, keyed by entity name."""
    return {
        name: Dimension(model, f"{name}_id") for name in (model.entity, *model.related)
    }


def get_all_dimensions(model: SemanticModel) -> dict[str, Dimension]:
    """Return the basic, entity and time dimensions of a model.

    Time dimensions are ``metric_time`` and ``<date>__<grain or calendar attribute>``.
    """
    dimensions = get_basic_dimensions(model) | get_entity_dimensions(model)
    dimensions[METRIC_TIME] = Dimension(model, model.dates[0])
    for name, dim in list(dimensions.items()):
        if dim.column in dim.model.dates:
            for grain in TIME_GRAINS:
                dimensions[f"{name}__{grain}"] = replace(dim, grain=grain)
            for attribute in CALENDAR_ATTRIBUTES:
                dimensions[f"{name}__{attribute}"] = replace(
                    dim, calendar_attribute=attribute
                )
    return dimensions


def find_dimension(model: SemanticModel, name: str) -> Dimension:
    """Look up a dimension by name, raising if the metrics of ``model`` cannot be sliced by it."""
    if dimension := get_all_dimensions(model).get(name):
        return dimension
    if name in get_all_dimensions(CLAIM_MODEL):
        raise MetricRequestError(
            f"a {model.entity} metric cannot be sliced by {name!r}: "
            "each policy and its premium would be counted once for every claim"
        )
    raise MetricRequestError(
        f"unknown dimension {name!r}; choose from {[*get_basic_dimensions(model), METRIC_TIME]}"
    )
