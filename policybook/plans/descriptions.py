"""Data dictionary for the marts. A column name has the same meaning in every mart."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

COLUMN_DESCRIPTIONS = {
    # Customers
    "customer_id": "Identifies the customer; on a fact, the holder of the policy.",
    "customer_name": "The name as the source system sent it.",
    "state_code": "Two-letter code of the US state in which the customer lives.",
    "age": "How old the customer is, in years.",
    "age_band": "The customer's age as 18-29, 30-44, 45-59, 60+ or Unknown.",
    "customer_segment": "The marketing group that the customer is assigned to.",
    # Policies
    "policy_id": "Identifies the policy.",
    "policy_number": "The number printed on the policy's documents.",
    "policy_type": "Line of business, such as Auto or Home.",
    "policy_status": "Where the policy stands, such as Active or Lapsed.",
    "policy_start_date": "The day on which cover began.",
    "coverage_amount": "The most that the policy pays, in dollars.",
    "annual_premium_amount": "Yearly premium as written, collected or not, in dollars.",
    "is_active_policy": "Whether the policy's status is exactly Active; never null.",
    # Claims
    "claim_id": "Identifies the claim.",
    "claim_number": "The number quoted to the claimant.",
    "claim_category": "Kind of loss, such as Collision or Theft.",
    "claim_status": "How far handling has got, such as Open, Settled or Denied.",
    "claim_date": "The day on which the claim was filed.",
    "settlement_date": "The day on which the claim was closed; null while it is open.",
    "claim_amount": "What the claimant asked for, in dollars.",
    "settlement_amount": "What was paid on the claim, in dollars.",
    "days_to_settlement": "Days from filing to closing, as the source system counted them.",
    "is_settled_claim": "Whether the claim's status is exactly Settled; never null.",
    # Transactions
    "transaction_id": "Identifies the transaction.",
    "transaction_type": "Why money moved, such as Premium Payment or Refund.",
    "transaction_status": "Whether it moved: Completed, Pending or Failed.",
    "transaction_date": "The day on which the transaction was recorded.",
    "transaction_amount": "Dollars received; negative for money returned.",
    "is_completed_transaction": "Whether the status is exactly Completed; never null.",
    # Policy-level aggregates
    "total_premium_paid": "Sum of the policy's completed premium payments, in dollars.",
    "total_premium_adjustments": "Sum of the policy's completed adjustments, in dollars.",
    "total_net_premium_collected": "Sum of all the policy's completed transactions, in dollars.",
    "transaction_count": "How many transactions of any status the policy has.",
    "claim_count": "How many claims of any status the policy has.",
    "settled_claim_count": "How many of the policy's claims are settled.",
    "total_claim_amount": "Sum asked for in the policy's claims of any status, in dollars.",
    "total_settlement_paid": "Sum paid on the policy's settled claims, in dollars.",
    # Calendar
    "date_day": "The calendar day; join any date of a fact to this.",
    "year_number": "Calendar year, such as 2024.",
    "quarter_number": "Quarter of the year, 1 to 4.",
    "month_number": "Month of the year, 1 to 12.",
    "month_name": "The month's full English name.",
    "day_of_month": "Position of the day in its month, from 1.",
    "day_of_year": "Position of the day in its year, from 1.",
    "day_of_week": "Weekday as a number, from 0 for Sunday to 6 for Saturday.",
    "day_name": "The weekday's full English name.",
    "week_of_year": "ISO 8601 week number, 1 to 53.",
    "is_weekend": "Whether the day is a Saturday or a Sunday.",
    "year_month": "Label of the month, such as 2024-01.",
    "year_quarter": "Label of the quarter, such as 2024-Q1.",
}


def with_column_comments(mart: DataFrame) -> DataFrame:
    """Attach each column's description as comment metadata, which ``DESCRIBE`` displays."""
    comments = {name: {"comment": COLUMN_DESCRIPTIONS[name]} for name in mart.columns}
    return mart.select(
        [col(name).alias(name, metadata=comments[name]) for name in comments]
    )
