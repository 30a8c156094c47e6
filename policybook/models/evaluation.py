"""Evaluate models on held-out data and publish them with their evaluation metrics."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, floor, lit

from policybook.functions.money import safe_divide
from policybook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Number of histogram bins used for ROC AUC. Probabilities in the same bin count as ties.
RANKING_STEPS = 100_000


@dataclass(frozen=True)
class FitResult:
    """A model's results and a function that evaluates them into a single row of metrics.

    The fitted model is kept in two forms: ``pipeline`` for scoring, ``parameters`` for inspection.
    """

    results: DataFrame
    evaluate: Callable[[DataFrame], DataFrame]
    pipeline: PipelineModel | None = None
    parameters: DataFrame | None = None


def publish(warehouse: Warehouse, name: str, fit: FitResult) -> DataFrame:
    """Write the tables ``name``, ``<name>_evaluation`` and ``<name>_parameters``.

    The evaluation records the saved pipeline's path, keeping results, metrics and model in sync.
    """
    model_path = None
    if fit.pipeline:
        model_path = f"_models/{name}/{uuid4().hex}"
        fit.pipeline.save(f"{warehouse.root}/{model_path}")
    with warehouse.transaction() as txn:
        parameters = (
            {} if fit.parameters is None else {f"{name}_parameters": fit.parameters}
        )
        txn.replace({name: fit.results} | parameters)
        evaluation_df = fit.evaluate(txn.read(name))
        evaluation_df = evaluation_df.withColumn(
            "saved_as", lit(model_path).cast("string")
        )
        txn.replace({evaluation_table_name(name): evaluation_df})
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "%s: %s", name, txn.read(evaluation_table_name(name)).first().asDict()
        )
    return txn.read(name)


def evaluation_table_name(name: str) -> str:
    """Return the name of the evaluation table for the results table ``name``."""
    return f"{name}_evaluation"


def load_pipeline(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the pipeline that produced the results currently published as ``name``."""
    model_path = warehouse.read(evaluation_table_name(name)).first().saved_as
    if model_path is None:
        raise LookupError(f"no pipeline was saved for {name!r}")
    return PipelineModel.load(f"{warehouse.root}/{model_path}")


def compare_errors(
    metric_name: str, model_error: Column, baseline_error: Column
) -> list[Column]:
    """Return aggregate expressions that compare the mean errors of a model and a baseline."""
    return [
        lit(metric_name).alias("measure"),
        count("*").alias("test_rows"),
        avg(model_error).alias("model"),
        avg(baseline_error).alias("baseline"),
    ]


def constant_baseline_evaluator(
    metric_name: str,
    prediction: Column,
    baseline_agg: Column,
    error_fn: Callable[[Column], Column],
) -> Callable[[DataFrame], DataFrame]:
    """Build an evaluator that compares the model's test error with that of a constant baseline.

    The baseline always predicts ``baseline_agg``, computed over the training split.
    """

    def evaluate(results: DataFrame) -> DataFrame:
        baseline = (
            results.filter(col("split") == "train")
            .agg(baseline_agg.cast("double"))
            .scalar()
        )
        test_df = results.filter(col("split") == "test").withColumn(
            "constant", baseline
        )
        errors = compare_errors(
            metric_name, error_fn(prediction), error_fn(col("constant"))
        )
        return test_df.agg(*errors)

    return evaluate


def ranking_quality(results: DataFrame, outcome: str, probability: str) -> DataFrame:
    """Compute ROC AUC on the test split from a histogram of predicted probabilities."""
    histogram_df = (
        results.filter(col("split") == "test")
        .groupBy(floor(col(probability) * RANKING_STEPS).alias("step"))
        .agg(count_if(outcome).alias("hits"), count_if(~col(outcome)).alias("misses"))
    )
    negatives_below = F.sum("misses").over(Window.orderBy("step")) - col("misses") / 2
    return histogram_df.withColumn("pairs_won", col("hits") * negatives_below).agg(
        lit("area under the ROC curve").alias("measure"),
        coalesce(F.sum("hits") + F.sum("misses"), lit(0)).alias("test_rows"),
        safe_divide(
            F.sum("pairs_won"), F.sum("hits").cast("double") * F.sum("misses")
        ).alias("model"),
        lit(0.5).alias("baseline"),
    )
