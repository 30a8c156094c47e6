"""Test reports against hand-calculated results for small datasets."""

from datetime import date, timedelta

from policybook.catalog import JOBS
from tests.support import assert_same_rows, make_records, write_source

SETTLEMENT_COLUMNS = (
    "claim_category claim_status claim_date settlement_date settlement_amount"
)


def test_chain_ladder_reserves(spark, tmp_path):
    claims = make_records(
        SETTLEMENT_COLUMNS,
        ("Theft", "Settled", "2023-03-01", "2023-04-01", 100),
        ("Theft", "Settled", "2023-03-01", "2024-04-01", 100),
        ("Theft", "Settled", "2023-03-01", "2025-04-01", 50),
        ("Theft", "Settled", "2024-03-01", "2024-04-01", 300),
        ("Theft", "Settled", "2024-03-01", "2025-04-01", 100),
        ("Theft", "Settled", "2025-03-01", "2025-04-01", 80),
    )
    # The development factors are (200 + 400) / (100 + 300) = 1.5 and 250 / 200 = 1.25.
    assert_same_rows(
        JOBS["chain_ladder_reserves"](spark, write_source(tmp_path, raw_claims=claims)),
        [
            ("Theft", 2023, 250, 1.0, 250.0, 0.0),
            ("Theft", 2024, 400, 1.25, 500.0, 100.0),
            ("Theft", 2025, 80, 1.875, 150.0, 70.0),
        ],
    )


def test_earned_loss_ratio(spark, tmp_path):
    policy = {"policy_id": 1, "policy_type": "Home", "policy_start_date": "2025-01-22"}
    claims = [
        (1, "Settled", day, 5) for day in ("2025-01-21", "2025-01-22", "2026-01-22")
    ]
    source = write_source(
        tmp_path,
        raw_policies=[policy | {"annual_premium": 730}],
        raw_claims=make_records(
            "policy_id claim_status claim_date settlement_amount", *claims
        ),
    )
    assert_same_rows(
        JOBS["earned_loss_ratio_monthly"](spark, source).filter(
            "month(month_start) <= 2"
        ),
        [
            ("Home", date(2025, 1, 1), 10, 20.0, 5, 0.25),
            ("Home", date(2025, 2, 1), 28, 56.0, 0, 0.0),
            ("Home", date(2026, 1, 1), 21, 42.0, 0, 0.0),
        ],
    )


def test_settlement_survival_curve(spark, tmp_path):
    settled_claims = [
        ("Theft", "Settled", "2025-12-01", f"2025-12-{day:02}", 1)
        for day in (3, 11, 11)
    ]
    open_claims = [
        ("Theft", "Open", day, None, None) for day in ("2025-12-26", "2025-12-01")
    ]
    source = write_source(
        tmp_path,
        raw_claims=make_records(SETTLEMENT_COLUMNS, *settled_claims, *open_claims),
    )
    expected = [("Theft", 2, 5, 1, 4 / 5), ("Theft", 10, 3, 2, 4 / 15)]
    assert_same_rows(JOBS["settlement_survival_curve"](spark, source), expected)


def test_premium_bridge_covers_full_change_log(spark, tmp_path):
    updates = make_records(
        "update_id changed_at change_type policy_id policy_type policy_status annual_premium",
        (1, "2019-01-05", "upsert", 1, "Auto", "Active", 100),
        (2, "2019-01-06", "upsert", 2, "Auto", "Active", 50),
        (3, "2019-02-10", "upsert", 3, "Life", "Pending", 10),
        (4, "2019-03-01", "upsert", 1, "Auto", "Active", 120),
        (5, "2019-03-02", "upsert", 2, "Home", "Active", 70),
    )
    assert_same_rows(
        JOBS["premium_bridge"](spark, write_source(tmp_path, policy_updates=updates)),
        [
            (date(2019, 1, 31), "Auto", 0, 150, 0, 0, 150),
            (date(2019, 2, 28), "Auto", 150, 0, 0, 0, 150),
            (date(2019, 3, 31), "Auto", 150, 0, 20, 50, 120),
            (date(2019, 3, 31), "Home", 0, 70, 0, 0, 70),
        ],
    )


def test_credibility_loss_ratios(spark, tmp_path):
    payouts = [0, 200, 400, 600]
    source = write_source(
        tmp_path,
        raw_customers=make_records("customer_id state", (0, "OR"), (1, "VT")),
        raw_policies=make_records(
            "policy_id customer_id policy_type annual_premium",
            *[(n, n // 2, "Auto", 100) for n in range(4)],
        ),
        raw_claims=make_records(
            "policy_id claim_status settlement_amount",
            *[(n, "Settled", paid) for n, paid in enumerate(payouts)],
        ),
    )
    # Within-state variance is 400 / 2 = 200 and between-state variance is (1600 - 200) / 200 = 7,
    # so the credibility factor is 200 / (200 + 200 / 7).
    result_df = JOBS["credibility_loss_ratios"](spark, source)
    assert_same_rows(
        result_df.select(
            "state_code", "loss_ratio", "line_ratio", "credibility", "credible_ratio"
        ),
        [("OR", 1.0, 3.0, 0.875, 1.25), ("VT", 5.0, 3.0, 0.875, 4.75)],
    )


def test_excess_of_loss_layers(spark, tmp_path):
    claims = [
        ("Theft", "Settled", "2024-05-01", None, paid) for paid in (10_000, 40_000)
    ]
    source = write_source(
        tmp_path, raw_claims=make_records(SETTLEMENT_COLUMNS, *claims)
    )
    assert_same_rows(
        JOBS["excess_of_loss_layers"](spark, source),
        [
            (2024, 0, 10_000, 2, 20_000, 0.4),
            (2024, 10_000, 25_000, 1, 15_000, 0.3),
            (2024, 25_000, 100_000, 1, 15_000, 0.3),
        ],
    )


def test_catastrophe_events_detects_early_spike_and_ignores_placeholder_date(
    spark, tmp_path
):
    storm_dates = [date(2016, 2, 10), date(2016, 2, 12)]
    claim_dates = [date(2016, 1, 1) + timedelta(days=n) for n in range(90)]
    claim_dates += 20 * [*storm_dates, date(1900, 1, 1)]
    claims = make_records(
        "claim_category claim_date claim_amount",
        *[("Property", d, 10) for d in claim_dates],
    )
    events_df = JOBS["catastrophe_events"](
        spark, write_source(tmp_path, raw_claims=claims)
    )
    assert_same_rows(events_df, [("Property", *storm_dates, 42, 2.0, 420)])


def test_label_variants(spark, tmp_path):
    statuses = ["Active"] * 3 + ["active"] * 2 + ["Active ", "Lapsed"]
    source = write_source(
        tmp_path, raw_policies=[{"policy_status": s} for s in statuses]
    )
    assert_same_rows(
        JOBS["label_variants"](spark, source),
        [
            ("raw_policies", "policy_status", "active", 2, "Active", 3),
            ("raw_policies", "policy_status", "Active ", 1, "Active", 3),
        ],
    )
