"""Column-expression building blocks shared by the operators."""

from gradeworks.functions.numeric import (
    exact_mean,
    ladder,
    mean_half_up,
    pct_half_up,
    round_half_even,
    round_half_up,
    safe_corr,
)
from gradeworks.functions.text import (
    double_text,
    strip_whitespace,
    title_words,
)

__all__ = [
    "double_text", "exact_mean", "ladder", "mean_half_up", "pct_half_up", "round_half_even",
    "round_half_up", "safe_corr", "strip_whitespace", "title_words",
]
