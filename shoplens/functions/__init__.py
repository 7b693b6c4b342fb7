"""Column-level helpers shared by every operator."""

from shoplens.functions.numeric import (
    exact_mean,
    money_sum,
    r1,
    r2,
    safe_div,
    tile_of_rank,
)
from shoplens.functions.timeutil import utc_date, whole_minutes

__all__ = [
    "exact_mean",
    "money_sum",
    "r1",
    "r2",
    "safe_div",
    "tile_of_rank",
    "utc_date",
    "whole_minutes",
]
