"""Generalized linear models fitted on pre-aggregated training data.

Every feature is categorical or coarsely binned, so the training rows reduce to a limited number of
distinct feature combinations. Fitting on these groups, weighted by row count, gives the same
coefficients as fitting on the raw rows, and the cost per iteration does not grow with the data.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, count, explode, expr, from_json, lit

from policybook.operators.frames import constant_table, union_all
from policybook.sources.scratch import materialize

# Feature hashing: a categorical level's effect is the sum of its hash buckets' coefficients. This
# supports any cardinality, and levels that collide in one bucket still differ in the others.
LEVEL_BUCKETS = 1024
HASHES_PER_LEVEL = 3
# A low-weight pseudo-observation of the prior keeps the fit defined on empty or degenerate data.
PRIOR_WEIGHT = 0.001


@dataclass(frozen=True)
class NumericFeature:
    """A SQL expression centred on ``typical`` and binned. Nulls are imputed as ``typical``.

    Deviations beyond ``spread`` grow only logarithmically, so an outlier remains the most
    extreme value without dominating the fit.
    """

    sql: str
    typical: float
    spread: float
    step: float

    def centred(self) -> str:
        deviation = f"coalesce(double({self.sql}) - {self.typical}, 0)"
        compressed = f"{self.spread} * asinh({deviation} / {self.spread})"
        return f"rint({compressed} / {self.step}) * {self.step}"


@dataclass(frozen=True)
class Formula:
    """A GLM specification, with the label and features as SQL expressions over the input rows.

    ``shrinkage`` is a ridge penalty in units of rows, or of events for the Poisson family, so
    regularization weakens as the sample size grows.
    """

    family: str
    label: str
    prior: float
    categories: Mapping[str, str]
    numbers: Mapping[str, NumericFeature]
    shrinkage: float

    def fit(self, train_df: DataFrame) -> PipelineModel:
        """Fit a self-contained pipeline that adds ``prediction`` to data in the training schema."""
        encoder = self._encoder()
        grouped_df = (
            encoder.transform(train_df)
            .groupBy("buckets", *self.numbers)
            .agg(expr(f"avg(double({self.label})) AS label"), count("*").alias("rows"))
        )
        prior_df = constant_table(
            train_df.sparkSession, [(self.prior, PRIOR_WEIGHT)], ["label", "rows"]
        )
        prior_df = prior_df.withColumn("buckets", array(lit("prior")))
        grouped_df = materialize(union_all([grouped_df, prior_df]).fillna(0.0))

        sample_size = expr("rows * label" if self.family == "poisson" else "rows")
        bucket_sizes = grouped_df.withColumn("bucket", explode("buckets")).groupBy(
            "bucket"
        )
        bucket_sizes = dict(sorted(bucket_sizes.agg(F.sum(sample_size)).collect()))
        total_sample_size = max(
            sum(bucket_sizes.values()) / (len(self.categories) * HASHES_PER_LEVEL), 1.0
        )
        vectorizers = [
            CountVectorizerModel.from_vocabulary(
                list(bucket_sizes), "buckets", "flags"
            ),
            VectorAssembler(inputCols=["flags", *self.numbers], outputCol="features"),
        ]
        penalty = HASHES_PER_LEVEL * self.shrinkage / total_sample_size
        regression = GeneralizedLinearRegression(
            family=self.family, weightCol="rows", regParam=penalty, tol=1e-3
        )
        design_df = (
            PipelineModel(vectorizers)
            .transform(grouped_df)
            .select("features", "label", "rows")
        )
        design_df.persist()
        try:
            return PipelineModel([encoder, *vectorizers, regression.fit(design_df)])
        finally:
            design_df.unpersist()

    def coefficients(self, train_df: DataFrame, pipeline: PipelineModel) -> DataFrame:
        """Return the effect of each term in a fitted pipeline, on the link scale."""
        encoder, vectorizer, _, regression = pipeline.stages
        weights = regression.coefficients.toArray().tolist()
        bucket_weights = json.dumps(dict(zip(vectorizer.vocabulary, weights)))
        bucket_weights = from_json(lit(bucket_weights), "map<string, double>")
        effect = aggregate(
            expr(_hash_buckets_sql("term")),
            lit(0.0),
            lambda acc, b: acc + bucket_weights[b],
        )
        levels_df = (
            encoder.transform(train_df)
            .select(explode("levels").alias("term"))
            .distinct()
        )
        slopes = zip(self.numbers, weights[len(vectorizer.vocabulary) :], strict=True)
        numeric_terms = [("intercept", regression.intercept), *slopes]
        numeric_terms = constant_table(
            train_df.sparkSession, numeric_terms, ["term", "effect"]
        )
        return numeric_terms.union(levels_df.withColumn("effect", effect))

    def _encoder(self) -> SQLTransformer:
        levels = [
            f"concat_ws('=', '{name}', {sql})" for name, sql in self.categories.items()
        ]
        columns = [
            f"array({', '.join(levels)}) AS levels",
            f"concat({', '.join(map(_hash_buckets_sql, levels))}) AS buckets",
            *[
                f"{feature.centred()} AS {name}"
                for name, feature in self.numbers.items()
            ],
        ]
        return SQLTransformer(statement=f"SELECT *, {', '.join(columns)} FROM __THIS__")


def _hash_buckets_sql(level: str) -> str:
    hashes = (f"xxhash64({seed}, {level})" for seed in range(HASHES_PER_LEVEL))
    return f"array({', '.join(f'string(pmod({h}, {LEVEL_BUCKETS}))' for h in hashes)})"
