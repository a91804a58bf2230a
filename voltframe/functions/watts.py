"""Power values sent as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltframe.functions.appliance import strip_space

# A decimal number: optional sign, digits, at most one decimal point, one digit at least.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def coerce_watts(text: Column) -> Column:
    """Watt text to a double; anything but a finite decimal number is null."""
    trimmed = strip_space(text)
    value = trimmed.try_cast("double")
    finite = (F.abs(value) < F.lit(float("inf")))
    return F.when(trimmed.rlike(DECIMAL_PATTERN) & finite, value)


def nan_to_null(col: Column) -> Column:
    """NaN becomes null, so comparisons follow SQL null rules."""
    return F.nanvl(col, F.lit(None).cast("double"))
