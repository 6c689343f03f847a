"""Column expressions used by the operators: amounts, bands and text rules."""

from partwise.functions.amounts import (
    is_finite,
    mean_half_up,
    round_half_up,
    sum_cents,
    to_amount,
)
from partwise.functions.bands import SALARY_BOUNDS, SALARY_LABELS, band
from partwise.functions.text import canonical_text, landing_date, upper_full

__all__ = [
    "SALARY_BOUNDS",
    "SALARY_LABELS",
    "band",
    "canonical_text",
    "is_finite",
    "landing_date",
    "mean_half_up",
    "round_half_up",
    "sum_cents",
    "to_amount",
    "upper_full",
]
