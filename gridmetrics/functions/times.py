"""Timestamp and duration helpers. Days and hours are in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmetrics.functions.numbers import floor_div, floor_to_step

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

_YEAR_10000_MS = 253_402_300_800_000
_DIGITS_PATTERN = r"\A[0-9]+\z"
_ISO_UTC_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z\z"
)


def utc_day(ts: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), DAY_US).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(floor_to_step(F.unix_micros(ts), HOUR_US))


def time_of_day_bucket(epoch_us: Column, bucket_hours: int) -> Column:
    """Return the zero-based bucket index within the UTC day, using buckets of ``bucket_hours`` hours."""
    return floor_div(F.pmod(epoch_us, F.lit(DAY_US)), bucket_hours * HOUR_US)


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def whole_micros(seconds: Column) -> Column:
    """Convert a non-negative duration in seconds to integer microseconds, rounding half up.

    Floating-point multiplication is used unless the result is close to a rounding tie, where precision
    error could change the outcome. Those rare values fall back to slower decimal arithmetic.
    """
    float_micros = seconds * SECOND_US
    exact_micros = (seconds.cast("decimal(18, 6)") * SECOND_US).cast("long")
    return F.when(
        F.abs(float_micros - F.floor(float_micros) - 0.5) < 0.001, exact_micros
    ).otherwise(F.floor(float_micros + 0.5))


def normalize_timestamp(stamp: Column) -> Column:
    """The instant meant by epoch milliseconds or by text like ``2026-02-09T10:15:42.031250Z``.

    Anything else is null: impossible dates, other zones, more than six decimals, years from 10000.
    """
    millis = F.when(stamp.rlike(_DIGITS_PATTERN), stamp.try_cast("long"))
    iso_ts = F.when(stamp.rlike(_ISO_UTC_PATTERN), stamp.try_cast("timestamp_ltz"))
    return F.when(millis < _YEAR_10000_MS, F.timestamp_millis(millis)).otherwise(iso_ts)


def format_epoch_ms(ts: Column) -> Column:
    """Convert a timestamp to epoch milliseconds, floored to whole seconds."""
    return F.unix_seconds(ts) * 1000


def format_iso_timestamp(ts: Column) -> Column:
    """Format a timestamp as ISO 8601 UTC with six decimal places, omitting the fraction if it is zero."""
    micros = F.unix_micros(ts)
    utc_ntz = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + micros * F.expr(
        "INTERVAL '0.000001' SECOND"
    )
    fraction = F.pmod(micros, F.lit(SECOND_US))
    fraction_suffix = F.concat(F.lit("."), F.lpad(fraction.cast("string"), 6, "0"))
    return F.concat(
        F.translate(F.substring(utc_ntz.cast("string"), 1, 19), " ", "T"),
        F.when(fraction > 0, fraction_suffix).otherwise(""),
        F.lit("Z"),
    )
