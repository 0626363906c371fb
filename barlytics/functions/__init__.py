"""Column expressions and window specifications shared by the operators."""

from barlytics.functions.series import (
    round_half_away,
    safe_divide,
    series_order,
    series_window,
    trailing,
)

__all__ = ["series_order", "round_half_away", "safe_divide", "series_window", "trailing"]
