"""Column expressions shared by the operators: calendar months, labels,
safe logarithms, RFM code, score and tier."""

from cohortkit.functions.dates import (
    cohort_index,
    month_label,
    month_number,
    month_start,
)
from cohortkit.functions.scores import (
    TIER_LEVELS,
    decimal_label,
    level_order,
    ntile_of_rank,
    positive_log,
    rfm_code,
    rfm_score,
    tier_of_score,
)

__all__ = [
    "TIER_LEVELS",
    "cohort_index",
    "decimal_label",
    "level_order",
    "month_label",
    "month_number",
    "month_start",
    "ntile_of_rank",
    "positive_log",
    "rfm_code",
    "rfm_score",
    "tier_of_score",
]
