"""Business rules that map metrics to report labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum days since the last purchase for each churn status.
CHURN_LIMITS = {
    "Active (0-30 days)": 30,
    "Warm (31-90 days)": 90,
    "Cooling (91-180 days)": 180,
    "At Risk (181-365 days)": 365,
}
CHURNED = "Churned (365+ days)"

# Maximum discount percentage for each discount band.
NO_DISCOUNT = "No Discount"
DISCOUNT_LIMITS = {"1-10%": 10, "11-20%": 20}
HIGHEST_DISCOUNT_BAND = "21%+"

# Maximum cumulative revenue share, in percent, for classes A and B.
ABC_LIMITS = (80, 95)

# Recency, frequency and monetary score ranges for each RFM segment.
RFM_SEGMENTS = {
    "Champions": ((4, 5), (4, 5), (4, 5)),
    "Loyal Customers": ((3, 5), (3, 5), (1, 5)),
    "New Customers": ((4, 5), (1, 2), (1, 5)),
    "At Risk": ((1, 2), (3, 5), (1, 5)),
    "Lost": ((1, 2), (1, 2), (1, 5)),
}
RFM_DEFAULT_SEGMENT = "Needs Attention"


def churn_status(days_since_purchase: Column) -> Column:
    """Return the churn status. Customers with no purchase date are treated as churned."""
    return _bucketize(days_since_purchase, CHURN_LIMITS, CHURNED)


def discount_band(discount_pct: Column) -> Column:
    """Return the discount band. Surcharges (negative discounts) map to the lowest band and nulls to the highest."""
    band = _bucketize(discount_pct, DISCOUNT_LIMITS, HIGHEST_DISCOUNT_BAND)
    return F.when(discount_pct == 0, NO_DISCOUNT).otherwise(band)


def abc_class(
    cumulative: Column, total: Column, thresholds: tuple[int, int] = ABC_LIMITS
) -> Column:
    """Return the ABC (Pareto) class of a cumulative share, avoiding division to keep threshold comparisons exact."""
    scaled_cumulative = F.when(total > 0, cumulative * 100).when(
        total < 0, cumulative * -100
    )
    return _bucketize(
        scaled_cumulative,
        {"A": F.abs(total) * thresholds[0], "B": F.abs(total) * thresholds[1]},
        "C",
    )


def rfm_segment(recency: Column, frequency: Column, monetary: Column) -> Column:
    """Return the first RFM segment whose ranges match all three scores (each from 1 to 5)."""
    matches = [
        F.when(
            recency.between(*r) & frequency.between(*f) & monetary.between(*m), label
        )
        for label, (r, f, m) in RFM_SEGMENTS.items()
    ]
    return F.coalesce(*matches, F.lit(RFM_DEFAULT_SEGMENT))


def _bucketize(
    value: Column, upper_bounds: Mapping[str, int | Column], default_label: str
) -> Column:
    return F.coalesce(
        *[F.when(value <= bound, label) for label, bound in upper_bounds.items()],
        F.lit(default_label),
    )
