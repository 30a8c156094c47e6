"""Test that trained models beat their baselines on held-out data without data leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from policybook.catalog import JOBS
from policybook.models import forecast, predictions, segments
from policybook.models.evaluation import evaluation_table_name, load_pipeline
from policybook.models.glm import Formula
from policybook.plain_sql import load_statement
from policybook.plans.staging import Book
from policybook.sources.schemas import CLAIMS, CUSTOMERS, POLICIES
from policybook.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_records,
    collect_rows,
    sample_folder,
    sql_rows,
    write_source,
)

# Job name -> (reference SQL for the non-prediction columns, min prediction, max prediction).
MODELS = {
    "claim_frequency_model": ("frequency_examples", 1e-300, np.inf),
    "claim_payout_model": ("payout_examples", 0, np.inf),
    "settlement_time_model": ("settlement_examples", 0, np.inf),
    "policy_lapse_model": ("lapse_examples", 0, 1),
    "claim_volume_forecast": ("forecast_days", 0, np.inf),
    "customer_clusters": ("customer_profiles", 0, 5),
}


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path))


def run(job: str, source: str, warehouse: Warehouse) -> pd.DataFrame:
    """Run a job, validate its input columns and prediction range, and return a pandas DataFrame."""
    statement_name, lower_bound, upper_bound = MODELS[job]
    result = JOBS[job](warehouse.spark, source, warehouse.root)
    assert_matches_sql(result.drop(result.columns[-1]), statement_name, source)
    decimal_casts = {
        name: col(name).cast("double") for name, dtype in result.dtypes if "(" in dtype
    }
    pdf = result.withColumns(decimal_casts).toPandas()
    predicted = pdf.iloc[:, -1].astype(float)
    assert (
        np.isfinite(predicted).all()
        and predicted.between(lower_bound, upper_bound).all()
    )
    return pdf


def get_train_test_splits(pdf: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return pdf[pdf.split == "train"], pdf[pdf.split == "test"]


def assert_reported_metrics(
    warehouse: Warehouse, name: str, model_score: float, baseline_score: float
) -> None:
    report = warehouse.read(evaluation_table_name(name)).first()
    assert (report.model, report.baseline) == pytest.approx(
        (model_score, baseline_score), rel=1e-3
    )


@pytest.mark.parametrize("book", ["awkward", "empty"])
@pytest.mark.parametrize("job", MODELS)
def test_models_score_every_row_of_edge_case_datasets(request, warehouse, job, book):
    run(job, request.getfixturevalue(book), warehouse)


def test_claim_frequency(sample, warehouse):
    train, test = get_train_test_splits(run("claim_frequency_model", sample, warehouse))
    observed = test.first_year_claims

    def poisson_deviance(expected) -> float:
        return (
            2
            * (
                observed * np.log(observed.clip(lower=1) / expected)
                - observed
                + expected
            )
        ).mean()

    model_deviance = poisson_deviance(test.expected_claims)
    baseline_deviance = poisson_deviance(train.first_year_claims.mean())
    assert model_deviance <= 0.85 * baseline_deviance
    assert_reported_metrics(
        warehouse, "claim_frequency", model_deviance, baseline_deviance
    )
    coefficients = dict(collect_rows(warehouse.read("claim_frequency_parameters")))
    assert (
        coefficients["type=Health"]
        > coefficients["type=Auto"]
        > coefficients["type=Life"]
    )


def test_claim_payout(sample, warehouse):
    pdf = run("claim_payout_model", sample, warehouse)
    train, test = get_train_test_splits(
        pdf.assign(share=pdf.actual_payout / pdf.claim_amount)
    )
    model_mse = ((test.expected_payout / test.claim_amount - test.share) ** 2).mean()
    baseline_mse = ((train.share.mean() - test.share) ** 2).mean()
    assert model_mse <= 0.94 * baseline_mse
    assert_reported_metrics(warehouse, "claim_payout", model_mse, baseline_mse)


def test_settlement_time_and_saved_pipeline(spark, sample, warehouse):
    train, test = get_train_test_splits(run("settlement_time_model", sample, warehouse))
    model_mae = (test.predicted_days - test.actual_days).abs().mean()
    baseline_mae = (train.actual_days.median() - test.actual_days).abs().mean()
    assert model_mae <= 0.8 * baseline_mae
    assert_reported_metrics(warehouse, "settlement_time", model_mae, baseline_mae)

    new_claims = spark.sql(
        "SELECT explode(array('Medical', 'Liability')) AS claim_category, 900.00 AS claim_amount, "
        "'Unheard of' AS policy_type, string(NULL) AS state_code"
    )
    medical, liability = (
        load_pipeline(warehouse, "settlement_time").transform(new_claims).collect()
    )
    assert medical.prediction < liability.prediction


def test_lapse_model_auc_and_calibration(warehouse):
    train, test = get_train_test_splits(
        run("policy_lapse_model", sample_folder("sf0.1"), warehouse)
    )
    assert train.lapse_probability.mean() == pytest.approx(
        train.lapsed.mean(), abs=0.001
    )
    lapsed = test.lapse_probability[test.lapsed]
    retained = test.lapse_probability[~test.lapsed]
    auc = (np.sign(np.subtract.outer(lapsed.values, retained.values)).mean() + 1) / 2
    assert auc >= 0.58
    assert_reported_metrics(warehouse, "policy_lapse", auc, 0.5)


def test_held_out_rows_do_not_leak_into_training(spark, sample):
    book = Book.from_source(spark, sample)
    is_held_out = col("claim_date") >= predictions.CLAIM_TEST_FROM
    altered_days = when(is_held_out, 999).otherwise(col("days_to_settlement"))
    altered_book = Book.from_staged(
        {
            CUSTOMERS: book.customers,
            POLICIES: book.policies,
            CLAIMS: book.claims.withColumn("days_to_settlement", altered_days),
        }
    )
    original_predictions, altered_predictions = (
        collect_rows(
            predictions.settlement_time(b).results, "claim_id", "predicted_days"
        )
        for b in (book, altered_book)
    )
    assert_same_rows(original_predictions, altered_predictions)


def test_forecast_beats_prior_year_baseline_without_leakage(spark, sample, warehouse):
    forecast_pdf = run("claim_volume_forecast", sample, warehouse)
    model_mse = (
        (forecast_pdf.forecast_claims - forecast_pdf.actual_claims) ** 2
    ).mean()
    baseline_mse = (
        (forecast_pdf.baseline_claims - forecast_pdf.actual_claims) ** 2
    ).mean()
    assert model_mse <= 0.8 * baseline_mse
    assert_reported_metrics(warehouse, "claim_volume_forecast", model_mse, baseline_mse)

    history = Book.from_source(spark, sample).claims.where(
        "claim_date < DATE '2025-01-01'"
    )
    columns = ["claim_category", "date_day", "forecast_claims"]
    history_only_forecast = collect_rows(
        forecast.forecast_claim_volumes(history, 2025).results, *columns
    )
    assert_same_rows(
        history_only_forecast, forecast_pdf[columns].itertuples(index=False)
    )


def test_older_claims_affect_forecast(spark, sample):
    claims = Book.from_source(spark, sample).claims
    full_history_total, total_without_2019 = (
        forecast.forecast_claim_volumes(df, 2025)
        .results.agg(F.sum("forecast_claims"))
        .first()[0]
        for df in (claims, claims.where("year(claim_date) <> 2019"))
    )
    assert 0.001 < abs(total_without_2019 / full_history_total - 1) < 0.2


def test_large_counts_and_overpaid_claims_are_not_clipped(spark, tmp_path):
    policies = [(n, "Fleet" if n < 20 else "Auto", "2020-01-01") for n in range(40)]
    claims = [(n, n // 100, "2020-06-01", 100, "Settled", 150) for n in range(2001)]
    source = write_source(
        tmp_path,
        raw_policies=make_records("policy_id policy_type policy_start_date", *policies),
        raw_claims=make_records(
            "claim_id policy_id claim_date claim_amount claim_status settlement_amount",
            *claims
        ),
    )
    book = Book.from_source(spark, source)
    fleet = predictions.claim_frequency(book).results.where("policy_id = 0").first()
    assert fleet.expected_claims == pytest.approx(100, rel=0.05)
    payout = predictions.claim_payout(book).results.first()
    assert payout.expected_payout == pytest.approx(150, rel=0.01)


def test_rarest_level_of_high_cardinality_feature_gets_coefficient(spark):
    formula = Formula(
        "gaussian", "outcome", 0.0, {"code": "string(code)"}, {}, shrinkage=0.1
    )
    df = spark.range(600 * 20 + 10).selectExpr(
        "id div 20 AS code", "int(id >= 12000) AS outcome"
    )
    coefficients = dict(collect_rows(formula.coefficients(df, formula.fit(df))))
    assert (
        len(coefficients) == 602
        and coefficients["code=600"] - coefficients["code=0"] > 0.8
    )


def test_forecast_captures_weekly_seasonality(spark):
    monday = date(2021, 12, 27)
    claims = spark.range(157 * 50).select(
        lit("Theft").alias("claim_category"),
        (lit(monday) + 7 * (col("id") % 157 + 1).cast("int")).alias("claim_date"),
    )
    results = forecast.forecast_claim_volumes(claims, 2025).results
    forecast_by_day = dict(collect_rows(results, "date_day", "forecast_claims"))
    assert forecast_by_day[monday + timedelta(weeks=180)] == pytest.approx(50, rel=0.1)
    assert forecast_by_day[monday + timedelta(weeks=180, days=1)] < 1


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_clusters_are_compact_and_reproduced_by_saved_pipeline(scale, warehouse):
    customers = run("customer_clusters", sample_folder(scale), warehouse)
    features = np.log1p(customers.iloc[:, 1:5].clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.cluster).mean()
    assert list(centroids.index) == list(range(6))

    sq_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(features)), customers.cluster]
    unexplained_ratio = assigned_sq_distances.sum() / (features.values**2).sum()
    assert (
        unexplained_ratio <= 0.15
        and (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    )
    assert_reported_metrics(warehouse, "customer_clusters", unexplained_ratio, 1)

    saved_centroids = warehouse.read("customer_clusters_parameters").toPandas()
    saved_centroids = saved_centroids.pivot(
        index="cluster", columns="total", values="scaled_centre"
    )
    assert np.allclose(saved_centroids[centroids.columns], centroids, atol=0.01)

    stored_df = warehouse.read("customer_clusters").withColumnRenamed(
        "cluster", "stored"
    )
    rescored_df = load_pipeline(warehouse, "customer_clusters").transform(stored_df)
    assert rescored_df.where("cluster <> stored").isEmpty()


def test_six_distinct_customers_produce_six_clusters(tidy, warehouse):
    assert len(sql_rows(tidy, load_statement("customer_profiles"))) == 6
    assert sorted(run("customer_clusters", tidy, warehouse).cluster) == list(range(6))


def test_clustering_logs_non_convergence(awkward, warehouse, monkeypatch, caplog):
    monkeypatch.setattr(segments, "MAX_PASSES", 1)
    run("customer_clusters", awkward, warehouse)
    assert "still moving" in caplog.text
