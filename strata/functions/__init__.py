"""Column expressions shared by the operators. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from strata.functions.dates import end_of_day_micros, parse_day_month_year, utc_date
from strata.functions.money import exact_money, exact_sum, money_sum, round_money
from strata.functions.text import month_label, title_case, trim_spaces

__all__ = [
    "end_of_day_micros",
    "exact_money",
    "exact_sum",
    "money_sum",
    "month_label",
    "parse_day_month_year",
    "round_money",
    "title_case",
    "trim_spaces",
    "utc_date",
]
