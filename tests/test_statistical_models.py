"""Test statistical jobs against brute-force implementations. All customer names are synthetic."""

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest

from policybook.catalog import JOBS
from policybook.models.relativities import FACTORS, rating_relativities
from policybook.plain_sql import load_statement
from policybook.plans.marts import open_marts
from tests.support import (
    assert_same_rows,
    make_records,
    collect_rows,
    sql_rows,
    write_source,
)


@pytest.fixture(params=["sample", "awkward", "empty"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def within_one_edit(a: str, b: str) -> bool:
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


def find_groups_brute_force(source: str) -> list[tuple]:
    rows = sql_rows(
        source, "SELECT customer_id, customer_name, state, age FROM raw_customers"
    )
    groups = {row[0]: {row[0]} for row in rows if row[0] is not None}
    customers = [
        (r[0], r[1].lower().replace(" ", ""), *r[2:]) for r in rows if None not in r
    ]
    for a, b in combinations([customer for customer in customers if customer[1]], 2):
        if a[2] == b[2] and abs(a[3] - b[3]) <= 1 and within_one_edit(a[1], b[1]):
            merged = groups[a[0]] | groups[b[0]]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (customer_id, min(group), len(group)) for customer_id, group in groups.items()
    ]


def test_duplicate_groups(spark, source):
    groups_df = JOBS["customer_duplicate_groups"](spark, source)
    assert_same_rows(groups_df, find_groups_brute_force(source))


def test_duplicate_groups_handle_any_edit_position_and_name_length(large, tmp_path):
    rng, customers = random.Random(3), []
    for group_id in range(300):
        name = rng.choices(
            "abé🙂", k=rng.choice([1, 2, 3, 4, 7, 31, 32, 33, 64, 65, 1088, 1089])
        )
        for _ in range(3):
            age = rng.choice(
                [40, 41, 41, 42, 2**31 - 1, -(2**31)] if group_id < 20 else [40, 41]
            )
            customers.append(
                (len(customers), "".join(name).title(), f"S{group_id // 2}", age)
            )
            for _ in range(rng.choice([1, 1, 2])):
                random_pos = rng.randint(0, len(name))
                edit_pos = rng.choice(
                    [0, 31, 32, 33, len(name) - 1, len(name), random_pos]
                )
                name[edit_pos : edit_pos + rng.randint(0, 1)] = rng.choice(
                    ["", "x", "y ", "🙂"]
                )
    rows = make_records("customer_id customer_name state age", *customers)
    source = write_source(tmp_path, raw_customers=rows)
    groups_df = JOBS["customer_duplicate_groups"](large, source)
    assert_same_rows(groups_df, find_groups_brute_force(source))


def test_duplicate_groups_handle_placeholder_names_with_common_prefix(large, tmp_path):
    rng = random.Random(4)
    customers = [
        (n, f"Not Yet Known {rng.randrange(10**4):04}", "WA", n % 9) for n in range(900)
    ]
    rows = make_records("customer_id customer_name state age", *customers)
    source = write_source(tmp_path, files=3, raw_customers=rows)
    groups_df = JOBS["customer_duplicate_groups"](large, source)
    assert_same_rows(groups_df, find_groups_brute_force(source))


def test_outcome_probabilities_match_markov_chain_limit(spark, source):
    transitions_by_category = defaultdict(list)
    for category, *transition in sql_rows(source, load_statement("status_moves")):
        transitions_by_category[category].append(transition)
    expected = []
    for category, transitions in transitions_by_category.items():
        statuses = [
            "Settled",
            "Denied",
            *{s for transition in transitions for s in transition[:2]},
        ]
        counts = np.zeros((len(statuses), len(statuses)))
        for from_status, to_status, count in transitions:
            counts[statuses.index(from_status), statuses.index(to_status)] = count
        outgoing_counts = counts.sum(axis=1)
        transition_matrix = counts / np.maximum(outgoing_counts, 1)[:, None] + np.diag(
            outgoing_counts == 0
        )
        limit_matrix = np.linalg.matrix_power(transition_matrix, 10_000)
        for i in np.flatnonzero(outgoing_counts):
            expected.append(
                (category, statuses[i], int(outgoing_counts[i]), *limit_matrix[i, :2])
            )
    assert_same_rows(JOBS["claim_outcome_probabilities"](spark, source), expected)


def test_statuses_in_closed_cycle_have_zero_outcome_probability(spark, tmp_path):
    status_histories = [
        ["Open", "Ping", "Pong", "Ping"],
        ["Open", "Settled", "Open", "Lost"],
    ]
    updates = make_records(
        "update_id changed_at change_type claim_id claim_status",
        *[
            (10 * claim_id + step, "2026-01-01", "upsert", claim_id, status)
            for claim_id, history in enumerate(status_histories)
            for step, status in enumerate(history)
        ],
    )
    source = write_source(tmp_path, claim_updates=updates)
    probabilities_df = JOBS["claim_outcome_probabilities"](spark, source)
    assert sorted(row[1:] for row in collect_rows(probabilities_df)) == [
        ("Open", 3, 1 / 3, 0.0),
        ("Ping", 1, 0.0, 0.0),
        ("Pong", 1, 0.0, 0.0),
    ]


def assert_intervals_match_reference_bootstrap(spark, source: str) -> None:
    amounts_by_type = sql_rows(
        source,
        f"""SELECT policy_type, list(annual_premium_amount::DOUBLE),
                   list(total_settlement_paid::DOUBLE)
            FROM ({load_statement("fct_policy_summary")}) WHERE annual_premium_amount > 0 GROUP BY 1""",
    )
    intervals = {
        row.policy_type: row
        for row in JOBS["loss_ratio_intervals"](spark, source).collect()
    }
    assert len(intervals) == len(amounts_by_type)
    for policy_type, premiums, payouts in amounts_by_type:
        row, n = intervals[policy_type], len(premiums)
        assert (row.policy_rows, row.loss_ratio) == (
            n,
            pytest.approx(sum(payouts) / sum(premiums)),
        )
        if n < 30:
            assert row.lower_bound is row.upper_bound is None
            continue
        weights = np.random.default_rng(0).multinomial(n, [1 / n] * n, size=4000)
        percentiles = np.percentile(
            weights @ payouts / (weights @ premiums), [0.5, 6, 94, 99.5]
        )
        assert percentiles[0] <= row.lower_bound <= percentiles[1]
        assert percentiles[2] <= row.upper_bound <= percentiles[3]


def test_loss_ratio_intervals(spark, source):
    assert_intervals_match_reference_bootstrap(spark, source)


def test_intervals_for_policy_types_with_identical_rows_or_single_loss(
    spark, large, tmp_path
):
    policies = [(n, "Copies" if n < 3000 else "One loss", 100) for n in range(3040)]
    source = write_source(
        tmp_path,
        raw_policies=make_records("policy_id policy_type annual_premium", *policies),
        raw_claims=make_records(
            "policy_id claim_status settlement_amount",
            *[(n, "Settled", 250) for n in range(2000, 3001)],
        ),
    )
    assert_intervals_match_reference_bootstrap(spark, source)
    default_session_rows, large_session_rows = (
        set(collect_rows(JOBS["loss_ratio_intervals"](s, source)))
        for s in (spark, large)
    )
    assert default_session_rows == large_session_rows


def assert_balanced(result, source: str) -> None:
    cells = result.collect()
    assert_same_rows(
        [cell[:5] for cell in cells], sql_rows(source, load_statement("rating_cells"))
    )
    for cell in cells:
        assert min(cell[5:8]) >= 0
        assert cell.fitted_paid == pytest.approx(
            float(cell.premium) * np.prod(cell[5:8])
        )
    for dimension, factor in FACTORS.items():
        for level in {cell[dimension] for cell in cells}:
            level_cells = [cell for cell in cells if cell[dimension] == level]
            assert len({cell[factor] for cell in level_cells}) == 1
            paid = float(sum(cell.paid for cell in level_cells))
            assert sum(c.fitted_paid for c in level_cells) == pytest.approx(
                paid, rel=0.005, abs=1
            )


def test_relativities_balance(spark, source):
    assert_balanced(JOBS["rating_relativities"](spark, source), source)


def test_relativities_balance_without_broadcast_joins(large, tmp_path):
    cells = [
        (n, "AB"[n % 2], 20 + 30 * (n // 2 % 2), [None, "VT"][n // 4]) for n in range(8)
    ]
    source = write_source(
        tmp_path,
        raw_customers=make_records(
            "customer_id age state", *[(n, *cell) for n, _, *cell in cells]
        ),
        raw_policies=make_records(
            "policy_id customer_id policy_type annual_premium",
            *[(n, n, policy_type, 1000 + 90 * n) for n, policy_type, *_ in cells],
        ),
        raw_claims=make_records(
            "policy_id claim_status settlement_amount",
            *[(n, "Settled", 99 * n * n) for n in range(8)],
        ),
    )
    assert_balanced(rating_relativities(open_marts(large, source)), source)


def test_every_claim_is_scored_and_ranked_by_anomaly_score(large, source):
    scored_claims = JOBS["claim_anomaly_scores"](large, source).collect()
    sql = "SELECT claim_id, policy_id, claim_date, claim_category, claim_amount FROM raw_claims"
    assert_same_rows([row[:5] for row in scored_claims], sql_rows(source, sql))
    scores = [
        row.anomaly_score
        for row in sorted(scored_claims, key=lambda row: row.anomaly_rank)
    ]
    assert scores == sorted(scores, reverse=True) and all(
        0 <= score < 100 for score in scores
    )


def test_injected_anomalies_rank_highest_with_expected_reason(spark, tmp_path):
    base_date = date(2025, 6, 1)
    policies = [
        (n, 1, 50_000, date(2020, 1, 1) if n != 1 else base_date) for n in range(200)
    ]
    claims = [
        (n, n, base_date + timedelta(days=3), "Theft", 500 + n % 7 * 50)
        for n in range(1, 200)
    ]
    claims.append((0, 0, base_date, " THEFT", 4_000))
    source = write_source(
        tmp_path,
        raw_customers=[{"customer_id": 1}],
        raw_policies=make_records(
            "policy_id customer_id coverage_amount policy_start_date", *policies
        ),
        raw_claims=make_records(
            "claim_id policy_id claim_date claim_category claim_amount", *claims
        ),
    )
    top_anomalies = JOBS["claim_anomaly_scores"](spark, source).filter(
        "anomaly_rank <= 2"
    )
    assert dict(collect_rows(top_anomalies, "claim_id", "main_reason")) == {
        0: "large_amount",
        1: "new_policy",
    }
