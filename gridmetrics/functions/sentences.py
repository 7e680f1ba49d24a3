"""Format and parse gateway reply messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmetrics.functions.numbers import trunc_div

# Resolution in microseconds of result messages, which report seconds to four decimal places.
REPORTED_RESOLUTION_US = 100

INVALID_REQUEST_MESSAGE = "Internal error: request not understood."
UNKNOWN_ENGINE_MESSAGE = "Unknown engine."

_RESULT_PATTERN = r"\AResult: (OK|FAILED)\. Compute time: ([0-9]{1,9}\.[0-9]{4}) s\.\z"

# Maps the prefix of each non-result reply to its outcome.
_OUTCOME_BY_PREFIX = {
    "Accepted:": "accepted",
    "Rejected:": "rejected",
    "Unknown engine": "rejected",
    "Timeout:": "timeout",
    "Unreachable:": "error",
    "Internal error": "error",
}


def format_result(ok: Column, comp_us: Column) -> Column:
    """``Result: OK. Compute time: 0.1250 s.``, or null if an input is null or the time is negative.

    The time is rounded half up in integers, so no binary fraction can tip the last digit.
    """
    ticks = trunc_div(comp_us + REPORTED_RESOLUTION_US // 2, REPORTED_RESOLUTION_US)
    message = F.concat(
        F.lit("Result: "),
        F.when(ok, "OK").when(~ok, "FAILED"),
        F.lit(". Compute time: "),
        trunc_div(ticks, 10_000).cast("string"),
        F.lit("."),
        F.lpad((ticks % 10_000).cast("string"), 4, "0"),
        F.lit(" s."),
    )
    return F.when(comp_us >= 0, message)


def format_acceptance(exponent: Column) -> Column:
    """Format the acknowledgement for a background job."""
    return F.concat(
        F.lit("Accepted: job with pow "), exponent.cast("string"), F.lit(" started.")
    )


def format_rejection(exponent: Column) -> Column:
    """Format the rejection message for a size outside the engine's range."""
    return F.concat(
        F.lit("Rejected: pow "), exponent.cast("string"), F.lit(" is out of range.")
    )


def parse_reply_outcome(message: Column) -> Column:
    """Classify a reply as ok, failed, accepted, rejected, timeout, error or unreadable."""
    outcome = F.when(
        message.rlike(_RESULT_PATTERN),
        F.when(message.contains("OK"), "ok").otherwise("failed"),
    )
    for prefix, label in _OUTCOME_BY_PREFIX.items():
        outcome = outcome.when(message.startswith(prefix), label)
    return outcome.otherwise("unreadable")


def parse_compute_micros(message: Column) -> Column:
    """Extract the compute time in microseconds from a result message, or return null for any other message."""
    digits = F.replace(F.regexp_extract(message, _RESULT_PATTERN, 2), F.lit("."))
    return digits.try_cast("long") * REPORTED_RESOLUTION_US
