"""Small insurance books used as test datasets. All names and malformed lines are synthetic.

The premiums, payout totals and day counts in the clean book come from a published worked example,
whose results the metrics must reproduce.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from policybook.sources.schemas import (
    CLAIMS,
    CUSTOMERS,
    FEEDS,
    POLICIES,
    TRANSACTIONS,
    Feed,
)
from tests.support import make_records


def make_clean_book() -> dict[str, list[dict]]:
    """Build a book of eight valid policies, small enough to verify every total by hand."""
    policies = make_records(
        "policy_id customer_id policy_type policy_status annual_premium",
        (1, 1, "Auto", "Active", 1200),
        (2, 1, "Home", "Active", 1800),
        (3, 2, "Auto", "Active", 1400),
        (4, 3, "Auto", "Lapsed", 900),
        (5, 4, "Life", "Active", 600),
        (6, 5, "Auto", "Active", 850),
        (7, 6, "Auto", "Active", 1500),
        (8, 4, "Home", "Active", 2200),
    )
    claims = make_records(
        "policy_id claim_category claim_status settlement_amount days_to_settlement",
        (1, "Collision", "Settled", 10_000, 36),
        (1, "Collision", "Settled", 7_000, 44),
        (1, "Property", "Settled", 500, 46),
        (2, "Property", "Settled", 29_000, 45),
        (2, "Property", "Settled", 500, 48),
        (3, "Collision", "Settled", 3_200, 26),
        (3, "Collision", "Denied", 0, 15),
        (4, "Mortality", "Settled", 500_000, 56),
        (5, "Collision", "Settled", 3_800, 39),
        (6, "Property", "Open", None, None),
        (7, "Collision", "Settled", 5_500, 45),
        (8, "Collision", "Settled", 6_500, 31),
    )
    for policy in policies:
        policy_id = policy["policy_id"]
        policy.update(
            policy_number=f"P{policy_id}",
            coverage_amount=600_000,
            policy_start_date=date(2016 + policy_id, 1, 6),
        )
    for claim_id, claim in enumerate(claims, 1):
        claim_date = date(2024, claim_id, 10)
        days_to_settlement = claim["days_to_settlement"]
        claim.update(
            claim_id=claim_id,
            claim_number=f"C{claim_id}",
            claim_date=claim_date,
            claim_amount=(claim["settlement_amount"] or 0) + 100,
            settlement_date=days_to_settlement
            and claim_date + timedelta(days=days_to_settlement),
        )
    return {
        "raw_customers": make_records(
            "customer_id customer_name state age customer_segment",
            *[
                (n, f"Holder {n}", "OR" if n < 4 else "VT", 10 * n + 9, None)
                for n in range(1, 7)
            ],
        ),
        "raw_policies": policies,
        "raw_claims": claims,
        "raw_transactions": make_records(
            " ".join(TRANSACTIONS.columns),
            *[
                (n, n % 8 + 1, "2024-05-01", "Premium Payment", 100, "Completed")
                for n in range(24)
            ],
        ),
    }


def make_edge_case_book(seed: int = 7) -> dict[str, list[dict]]:
    """Build a book of edge cases: nulls, duplicates, ties, boundary dates and a skewed policy ID."""
    rng = random.Random(seed)
    row_counts = {CUSTOMERS: 60, POLICIES: 90, CLAIMS: 400, TRANSACTIONS: 700}
    book = {}
    for feed, row_count in row_counts.items():
        rows = [
            _random_record(rng, feed)
            | {"loaded_at": _maybe_null(rng, _random_timestamp(rng))}
            for _ in range(row_count)
        ]
        book[feed.raw_table] = (
            rows + rng.choices(rows, k=row_count // 10) + rows[:1] * (row_count // 5)
        )
    for table, feed in {"claim_updates": CLAIMS, "policy_updates": POLICIES}.items():
        updates = [
            _random_record(rng, feed)
            | {
                feed.id: 1 if rng.random() < 0.35 else rng.randrange(2, 140, 2),
                "update_id": update_id,
                "changed_at": _random_timestamp(rng),
                "change_type": rng.choices(["upsert", "delete", "DELETE"], [10, 2, 1])[
                    0
                ],
            }
            for update_id in range(300)
        ]
        noop_updates = [u | {"update_id": 1000 + u["update_id"]} for u in updates[:60]]
        for update in noop_updates:
            update["changed_at"] += timedelta(microseconds=1)
        book[table] = (
            updates + noop_updates + rng.choices(updates, k=30) + updates[:1] * 60
        )
    book["extract_lines"] = _random_delivery(rng)
    for rows in book.values():
        rng.shuffle(rows)
    return book


def make_extreme_value_book() -> dict[str, list[dict]]:
    """Build an edge-case book with the minimum, maximum and unusual values of each data type."""
    rng = random.Random(1)
    book = make_edge_case_book(seed=21)
    for rows in book.values():
        # Duplicate rows share one object, so they are mutated once and remain duplicates.
        for row in {id(row): row for row in rows}.values():
            for column, value in row.items():
                if column.endswith("_id"):
                    row[column] = _EXTREME_IDS.get(value, value)
                elif (
                    suffix := column.rpartition("_")[2]
                ) in _EXTREME_VALUES and rng.random() < 0.05:
                    row[column] = rng.choice(_EXTREME_VALUES[suffix])
    return book


_EXTREME_IDS = {1: -(2**63), 2: 2**63 - 1, 3: 0, 4: -1, 5: 2**53, 6: 2**53 + 1}
_EXTREME_VALUES = {
    **dict.fromkeys(
        ["amount", "premium"], ["9999999999999999.99", "-9999999999999999.99"]
    ),
    **dict.fromkeys(["age", "settlement"], [2**31 - 1, -(2**31)]),
    **dict.fromkeys(
        ["category", "type", "status"], ["", "\0", "\uffff", "🙂", "x" * 5000]
    ),
    "date": ["0001-01-01", "1582-10-10", "9998-12-31"],
    "at": ["0001-01-03", "1500-03-01 05:00", "9999-12-30 23:00"],
}
_CATEGORICAL_VALUES = {
    "state": ["CA", "CA", "NY", "ca", ""],
    "customer_segment": ["Standard", "High Value", "standard "],
    "customer_name": [
        "Ann Lee",
        "ann  lee",
        "Anne Lee",
        'Bo "B" Ray, Jr.',
        "Zoë",
        "Zoë",
        " ",
    ],
    "policy_type": ["Auto", "Auto", "Home", "Life", "auto", "ALL"],
    "policy_status": ["Active"] * 5 + ["Lapsed", "active", "Active "],
    "claim_category": ["Medical"] * 3 + ["Theft", "Medical "],
    "claim_status": ["Settled"] * 6 + ["Open", "In Review", "Denied", "settled"],
    "transaction_type": ["Premium Payment"] * 5
    + ["Adjustment", "Refund", "premium payment"],
    "transaction_status": ["Completed"] * 3 + ["Failed"] * 2 + ["Pending", "failed"],
}
_ID_RANGES = {
    "customer_id": 50,
    "policy_id": 80,
    "claim_id": 350,
    "transaction_id": 500,
}
_AMOUNTS = [
    "100.00",
    "100.00",
    "100.00",
    "0.00",
    "0.01",
    "-250.50",
    "999.99",
    "4000000000.55",
]
_BOUNDARY_DATES = [
    "2016-01-01",
    "2018-01-01",
    "2024-02-29",
    "2025-01-01",
    "2025-10-01",
    "2025-12-31",
]
_DAY_OFFSETS = [
    -366,
    -365,
    -364,
    -91,
    -31,
    -30,
    -15,
    -14,
    -8,
    -7,
    -1,
    0,
    0,
    1,
    7,
    30,
    90,
    181,
]
_MALFORMED_VALUES = [
    *[
        "N/A",
        " 7",
        "1e3",
        "+5",
        "5.",
        ".5",
        "٥",
        "2023-02-30",
        "2024-1-5",
        "0000-01-01",
        '""',
    ],
    *[
        "007",
        "2.5",
        "3.5",
        "-2.5",
        "1.005",
        "9" * 20,
        '"12"',
        '"a,b"',
        '"a""b"',
        "0001-01-01",
    ],
    *['"open', 'a"b', '"a"b', "x,y", "line\nbreak"],
]


def _maybe_null(rng: random.Random, value: object) -> object:
    return None if rng.random() < 0.06 else value


def _random_date(rng: random.Random) -> date:
    if rng.random() < 0.02:
        return rng.choice([date(1900, 1, 1), date(2099, 12, 31)])
    return date.fromisoformat(rng.choice(_BOUNDARY_DATES)) + timedelta(
        days=rng.choice(_DAY_OFFSETS)
    )


def _random_timestamp(rng: random.Random) -> datetime:
    if rng.random() < 0.05:
        # This time falls in New York's daylight saving time (DST) gap.
        return datetime(2025, 3, 9, 2, 30)
    return datetime.fromisoformat(
        f"{_random_date(rng)} {rng.choice(['00:00', '12:00', '23:59:59.5'])}"
    )


def _random_value(rng: random.Random, feed: Feed, column: str) -> object:
    if column in _ID_RANGES:
        is_hot_key = column != feed.id and rng.random() < 0.35
        return 1 if is_hot_key else rng.randint(1, _ID_RANGES[column])
    if column in _CATEGORICAL_VALUES:
        return rng.choice(_CATEGORICAL_VALUES[column])
    if column.endswith("_number"):
        return f"N-{rng.randrange(3000)}"
    if column.endswith("_date"):
        return _random_date(rng)
    if feed.columns[column] == "int":
        return rng.choice([-1, 0, 7, 17, 29, 30, 31, 44, 45, 59, 60, 999])
    return Decimal(rng.choice(_AMOUNTS))


def _random_record(rng: random.Random, feed: Feed) -> dict:
    record = {
        column: _maybe_null(rng, _random_value(rng, feed, column))
        for column in feed.columns
    }
    if feed in (CUSTOMERS, POLICIES) and rng.random() < 0.03:
        record[feed.id] = 1
    return record


def _random_delivery(rng: random.Random) -> list[dict]:
    def random_line(feed: Feed) -> str:
        fields = [
            "" if value is None else str(value)
            for value in _random_record(rng, feed).values()
        ]
        fields = ['"' + f.replace('"', '""') + '"' if '"' in f else f for f in fields]
        if rng.random() < 0.5:
            fields[rng.randrange(len(fields))] = rng.choice(_MALFORMED_VALUES)
        return rng.choices(
            [",".join(fields), ",".join(fields[1:]), "", " "], [30, 1, 1, 1]
        )[0]

    files = [("Claims", 1, 1, [CLAIMS.header, random_line(CLAIMS)])]
    for feed in FEEDS:
        files += [
            (
                feed.name,
                1,
                1,
                [feed.header, *[random_line(feed) for _ in range(200)], feed.header],
            ),
            (feed.name, 2, 1, [feed.header]),
            (
                feed.name,
                3,
                1,
                [feed.header.upper(), random_line(feed), random_line(feed)],
            ),
            (feed.name, 4, 2, [feed.header, random_line(feed)]),
            (
                feed.name,
                5,
                0,
                [random_line(feed), feed.header, "," * (len(feed.columns) - 1)],
            ),
        ]
    return [
        {"feed": feed, "file_id": file_id, "line_no": line_no, "line_text": text}
        for feed, file_id, first_line_no, lines in files
        for line_no, text in enumerate(lines, first_line_no)
    ]
