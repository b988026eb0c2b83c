"""Parsing the daily exchange-rate JSON.

Each FX row holds a JSON object from currency code to units of that currency
per one USD. Values are numbers, or now and then a string holding a number.
Keys are kept exactly as written (case matters).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RAW_MAP = "map<string,string>"
NUMBER = r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"


def numeric_rates(json_text: Column) -> Column:
    """``map<string,double>`` of every key whose value is a number or numeric string.

    Parsing to a map of strings first keeps one quoted rate from nulling the
    whole map, which a direct ``map<string,double>`` parse would do.
    """
    raw = F.from_json(json_text, RAW_MAP)
    as_double = F.transform_values(raw, lambda _k, v: F.when(v.rlike(NUMBER), v.try_cast("double")))
    return F.map_filter(as_double, lambda _k, v: v.isNotNull() & ~F.isnan(v))


def usable_rate(rate: Column) -> Column:
    """A rate can convert money when it is finite and above zero."""
    return rate.isNotNull() & ~F.isnan(rate) & (rate > 0) & (rate < float("inf"))


def parse_rates(json_text: Column) -> Column:
    """``map<string,double>`` of usable rates only; other keys are left out."""
    return F.map_filter(numeric_rates(json_text), lambda _k, v: usable_rate(v))


def lenient_rates(json_text: Column) -> Column:
    """Numeric rates including zero and negatives, for the lenient variant."""
    return numeric_rates(json_text)


def rate_of(rates: Column, currency: Column | str) -> Column:
    """Rate of ``currency`` in a rate map, NULL when the key is absent."""
    key = F.lit(currency) if isinstance(currency, str) else currency
    return F.try_element_at(rates, key)
