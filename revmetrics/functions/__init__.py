"""Column expressions shared by the revenue jobs: calendars, money, rates, time."""

from revmetrics.functions.calendar import Calendar
from revmetrics.functions.money import format_amount, minor_to_decimal, round_half_away
from revmetrics.functions.rates import lenient_rates, parse_rates, usable_rate
from revmetrics.functions.time import day_in_zone, local_day

__all__ = [
    "Calendar",
    "day_in_zone",
    "format_amount",
    "lenient_rates",
    "local_day",
    "minor_to_decimal",
    "parse_rates",
    "round_half_away",
    "usable_rate",
]
