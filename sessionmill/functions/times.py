"""Column expressions for parsing log timestamps and truncating them to calendar units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_8601 = r"\A\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?\z"
# Other ISO 8601 formats: no dashes or colons, no seconds, or a comma as the decimal separator.
_LENIENT_TIMESTAMP_PATTERN = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?(?![\d:.])"
)
# Almost all timestamps use this format, which parses several times faster with the "Z" stripped.
_CANONICAL_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z"
_END_OF_YEAR_9999_MS = 253_402_300_799_999


def parse_timestamp(text: Column) -> Column:
    """Parse ISO 8601 or epoch milliseconds into a timestamp truncated to milliseconds, else null.

    The regex rejects other formats that Spark's cast would accept, such as a time without a date.
    """
    expanded = F.regexp_replace(
        text, _LENIENT_TIMESTAMP_PATTERN, r"$1-$2-$3T$4:$5:$6.$7\0"
    )
    normalised = F.replace(expanded, F.lit(":.0"), F.lit(":00"))
    millis = F.regexp_extract(text, r"\A[0-9]+\z", 0).try_cast("bigint")
    return (
        F.when(
            text.rlike(_CANONICAL_TIMESTAMP_PATTERN),
            F.substring_index(text, "Z", 1).try_cast("timestamp"),
        )
        .when(millis <= _END_OF_YEAR_9999_MS, F.timestamp_millis(millis))
        .when(
            normalised.rlike(_ISO_8601),
            F.date_trunc("millisecond", normalised.try_cast("timestamp")),
        )
    )


def week_start(ts: Column | str) -> Column:
    """Return the date of the Monday on or before `ts`."""
    return F.trunc(F.to_date(ts), "week")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of second boundaries crossed, so 0.9 s to 1.1 s gives 1."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from `start` to `end`, negative if `end` is earlier."""
    return F.unix_millis(end) - F.unix_millis(start)


def time_bucket(ts: Column | str, length_ms: int) -> Column:
    """Return the index of the tumbling window of `length_ms` that contains `ts`."""
    return F.floor(F.unix_millis(ts) / length_ms)
