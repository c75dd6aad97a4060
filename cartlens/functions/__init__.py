"""Column expressions shared across the library (all built-in Spark functions)."""

from cartlens.functions.dates import month_of, months_between_months
from cartlens.functions.exact import MONEY, mean, money, percent, round_ratio

__all__ = ["MONEY", "mean", "money", "month_of", "months_between_months", "percent", "round_ratio"]
