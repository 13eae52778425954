"""Unit conversion expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DURATION_PATTERN = r"^([+-]?(?:\d+\.?\d*|\.\d+))(ns|us|ms|s)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_us(text: Column | str) -> Column:
    """A signed number with an ns/us/ms/s suffix, in microseconds; any other text is NULL."""
    t = F.trim(_col(text))
    # Only text of the pattern gets here, so its ending is the unit and the rest a number.
    value = F.rtrim(t, F.lit("mnus")).try_cast("double")
    scaled = (
        F.when(t.endswith("ns"), value / F.lit(1000.0))
        .when(t.endswith("us"), value)
        .when(t.endswith("ms"), value * F.lit(1000.0))
        .otherwise(value * F.lit(1_000_000.0))
    )
    return F.when(t.rlike(DURATION_PATTERN), scaled)


def seconds_to(value: Column | str, unit: str) -> Column:
    """Seconds to 'ms' or 'us'."""
    factor = {"ms": 1_000.0, "us": 1_000_000.0}[unit]
    return _col(value) * F.lit(factor)


def us_to_ms(value: Column | str) -> Column:
    return _col(value).cast("double") / F.lit(1000.0)
