"""Business label constants and the predicates built on them.

Labels must match exactly: ``active`` and ``Active `` do not equal ``Active``. Quality checks report
such values; the models do not try to correct them. Every predicate returns false for a null label.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, lower, regexp_replace, when

# Labels referenced by business rules.
ACTIVE = "Active"
LAPSED = "Lapsed"
SETTLED = "Settled"
DENIED = "Denied"
COMPLETED = "Completed"
FAILED = "Failed"
PREMIUM_PAYMENT = "Premium Payment"
ADJUSTMENT = "Adjustment"

# Values documented by the source systems. Not exhaustive: other values are reported, not rejected.
POLICY_TYPES = ("Auto", "Home", "Life", "Health")
POLICY_STATUSES = (ACTIVE, LAPSED, "Cancelled", "Expired", "Pending")
CLAIM_STATUSES = ("Open", "In Review", "Pending", SETTLED, DENIED)
TRANSACTION_STATUSES = (COMPLETED, "Pending", FAILED)

# Age bands mapped to their exclusive upper bounds.
BOUNDED_AGE_BANDS = {"18-29": 30, "30-44": 45, "45-59": 60}
OLDEST_AGE_BAND = "60+"
UNKNOWN_AGE_BAND = "Unknown"
AGE_BANDS = (*BOUNDED_AGE_BANDS, OLDEST_AGE_BAND, UNKNOWN_AGE_BAND)


def age_band() -> Column:
    """Return the customer's age band, never null. Minors fall into the youngest band."""
    age = col("age")
    band = when(age.isNull(), UNKNOWN_AGE_BAND)
    for label, upper_bound in BOUNDED_AGE_BANDS.items():
        band = band.when(age < upper_bound, label)
    return band.otherwise(OLDEST_AGE_BAND)


def normalize_label(label: Column) -> Column:
    """Lowercase a label and remove whitespace so that formatting variants compare equal."""
    return lower(regexp_replace(label, r"[\s\u00a0]", ""))


def is_active() -> Column:
    """Return whether the policy is in force."""
    return col("policy_status").eqNullSafe(ACTIVE)


def is_settled() -> Column:
    """Return whether the claim status is settled, regardless of any settlement date or amount."""
    return col("claim_status").eqNullSafe(SETTLED)


def is_completed() -> Column:
    """Return whether the transaction completed, meaning funds were transferred."""
    return col("transaction_status").eqNullSafe(COMPLETED)


def is_failed() -> Column:
    """Return whether the transaction failed."""
    return col("transaction_status").eqNullSafe(FAILED)


def is_premium_payment() -> Column:
    """The transaction is a premium payment, whatever its status."""
    return col("transaction_type").eqNullSafe(PREMIUM_PAYMENT)


def is_adjustment() -> Column:
    """Return whether the transaction is a premium adjustment, regardless of status."""
    return col("transaction_type").eqNullSafe(ADJUSTMENT)


def is_delete() -> Column:
    """Return whether the changelog entry deletes its policy or claim."""
    return col("change_type").eqNullSafe("delete")
