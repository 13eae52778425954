"""Time column expressions.

Instants are carried as LONG microseconds since 1970 (``*_us``) so that
differences are exact; TIMESTAMP columns are produced only for output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND

# Month abbreviations as they appear in capture and payload time text.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Zone abbreviations a probe may print after its capture time, with their UTC offsets in hours.
ZONE_OFFSETS_HOURS = {"UTC": 0, "EST": -5, "EDT": -4}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_us(epoch: Column | str) -> Column:
    """Float epoch seconds to integer microseconds, rounded half up; NaN and infinities give NULL."""
    us = _col(epoch) * F.lit(MICROS_PER_SECOND)
    whole = us.try_cast("long")
    # The same as F.round, which takes many times as long since it goes through decimal text.
    return whole + F.when(us - whole >= 0.5, 1).when(us - whole <= -0.5, -1).otherwise(0)


def us_to_ts(us: Column | str) -> Column:
    """Microseconds since 1970 to a TIMESTAMP instant."""
    return F.timestamp_micros(_col(us))


def ts_to_us(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts))


def format_local(ts: Column | str, zone: str, pattern: str = "yyyy-MM-dd HH:mm:ss.SSSSSS") -> Column:
    """Instant as local wall-clock text in ``zone``, microseconds included."""
    return F.date_format(F.from_utc_timestamp(_col(ts), zone), pattern)


def truncate_second(ts: Column | str) -> Column:
    return F.date_trunc("second", _col(ts))


def local_midnight_us(day: str, zone: str) -> Column:
    """Start of a local calendar day as UTC microseconds (a literal expression)."""
    return ts_to_us(F.to_utc_timestamp(F.lit(day).cast("timestamp"), zone))


def local_hour(us: Column | str, zone: str) -> Column:
    return F.hour(F.from_utc_timestamp(us_to_ts(us), zone))


def local_date(us: Column | str, zone: str) -> Column:
    return F.to_date(F.from_utc_timestamp(us_to_ts(us), zone))


def hour_bucket_us(us: Column | str, width_us: int = MICROS_PER_HOUR) -> Column:
    """Start of the half-open, epoch-aligned bucket holding ``us``."""
    return F.floor(_col(us) / F.lit(width_us)).cast("long") * F.lit(width_us)


def _month_number(text: Column) -> Column:
    return F.array_position(F.array(*[F.lit(m) for m in MONTHS]), text).cast("int")


def parse_capture_text_us(text: Column | str, zones: dict[str, int] | None = None) -> Column:
    """Parse 'Mon dd, yyyy HH:MM:SS[.f{1,9}] ZONE' to microseconds since 1970.

    Digits beyond the microsecond are dropped; unknown zones, months or
    malformed text give NULL.
    """
    zones = zones if zones is not None else ZONE_OFFSETS_HOURS
    pattern = r"^([A-Z][a-z]{2}) (\d{2}), (\d{4}) (\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))? ([A-Z]+)$"
    t = _col(text)
    month = _month_number(F.regexp_extract(t, pattern, 1))
    day = F.regexp_extract(t, pattern, 2).cast("int")
    year = F.regexp_extract(t, pattern, 3).cast("int")
    hh = F.regexp_extract(t, pattern, 4).cast("int")
    mi = F.regexp_extract(t, pattern, 5).cast("int")
    ss = F.regexp_extract(t, pattern, 6).cast("int")
    frac = F.regexp_extract(t, pattern, 7)
    zone = F.regexp_extract(t, pattern, 8)
    micros = F.rpad(F.substring(frac, 1, 6), 6, "0").cast("long")
    offset_h = F.element_at(F.create_map(*[x for k, v in zones.items() for x in (F.lit(k), F.lit(v))]), zone)
    wall = F.try_make_timestamp_ntz(year, month, day, hh, mi, ss.cast("decimal(8,6)"))
    wall_us = ts_to_us(wall.cast("timestamp"))
    parsed = wall_us + micros - offset_h.cast("long") * F.lit(MICROS_PER_HOUR)
    ok = t.rlike(pattern) & month.isNotNull() & (month > 0) & offset_h.isNotNull()
    return F.when(ok, parsed)


def parse_payload_time_us(text: Column | str) -> Column:
    """Payload send time ('Mon dd, yyyy HH:MM:SS.fffffffff UTC') in microseconds; '0' or junk gives NULL."""
    return parse_capture_text_us(text, {"UTC": 0})


def from_date_hour(day: Column | str, hour_text: Column | str) -> Column:
    """Date plus a 1-based hour column; hour 1 is midnight. Rounded half to even; non-numeric gives NULL."""
    hour = F.bround((_col(hour_text)).try_cast("double"), 0).try_cast("long")
    return F.when(hour.isNotNull(), F.timestamp_add("HOUR", hour - 1, _col(day).cast("timestamp")))


def from_date_interval(day: Column | str, hour: Column | str, minute: Column | str | None = None,
                       quarter: Column | str | None = None) -> Column:
    """Date, 0-based hour and either a minute or a 1-based fifteen-minute interval."""
    base = F.timestamp_add("HOUR", (_col(hour)).try_cast("long"), _col(day).cast("timestamp"))
    if minute is not None:
        return F.timestamp_add("MINUTE", (_col(minute)).try_cast("long"), base)
    if quarter is not None:
        return F.timestamp_add("MINUTE", ((_col(quarter)).try_cast("long") - 1) * 15, base)
    return base


# Spreadsheet serial day numbers count days since 1899-12-30; day 25569 is 1970-01-01.
EXCEL_UNIX_EPOCH_DAY = 25569


def from_excel_serial(serial: Column | str) -> Column:
    """Serial day number to a timestamp cut to the second (rounded to the microsecond first)."""
    us = F.round((_col(serial).cast("double") - F.lit(EXCEL_UNIX_EPOCH_DAY)) * F.lit(86_400 * MICROS_PER_SECOND))
    return F.date_trunc("second", F.timestamp_micros(us.cast("long")))


def add_quarters(year: Column | str, quarter: Column | str, n: Column | str | int) -> tuple[Column, Column]:
    """Shift (year, 1-based quarter) by ``n`` quarters; returns the new (year, quarter)."""
    n_col = F.lit(n) if isinstance(n, int) else _col(n)
    index = _col(year).cast("long") * 4 + (_col(quarter).cast("long") - 1) + n_col.cast("long")
    return F.floor(index / 4).cast("int"), (F.pmod(index, F.lit(4)) + 1).cast("int")
