"""Timestamp parsing and date arithmetic in UTC, independent of the session time zone."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds, the resolution of a Spark timestamp.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_STRICT_ISO_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
_LENIENT_ISO_PATTERN = (
    r"^(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d(?:\.\d+)?))?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 string to a timestamp, or return null if it is invalid.

    The time zone defaults to UTC and the time to midnight. A plain cast would default to the
    session time zone and accept values such as ``2025`` or ``15:00``, so the string is validated
    and normalized first.
    """

    def extract_group(index: int, default: str = "00") -> Column:
        return F.regexp_replace(
            F.regexp_extract(text, _LENIENT_ISO_PATTERN, index), "^$", default
        )

    normalized = F.format_string(
        "%s-%s-%sT%s:%s:%s%s", *map(extract_group, range(1, 7)), extract_group(7, "Z")
    )
    validated = F.when(text.rlike(_STRICT_ISO_PATTERN), text).when(
        text.rlike(_LENIENT_ISO_PATTERN), normalized
    )
    return validated.try_cast("timestamp")


def ingestion_time_sql(column: str = "ingested_at") -> str:
    """Return SQL that parses timezone-naive ISO strings as UTC; invalid values become null."""
    return f"try_cast(concat({column}, 'Z') AS TIMESTAMP)"


def parse_ingestion_time(column: str = "ingested_at") -> Column:
    """Parse timezone-naive ISO strings as UTC timestamps; invalid values become null."""
    return F.expr(ingestion_time_sql(column))


def format_iso(timestamp: Column | str) -> Column:
    """Format as a timezone-naive ISO string in UTC, with six fractional digits unless all are zero."""
    micros_of_day = F.pmod(F.unix_micros(timestamp), F.lit(MICROS_PER_DAY))
    formatted = F.format_string(
        "%sT%02d:%02d:%02d.%06d",
        utc_date(timestamp).cast("string"),
        F.floor(micros_of_day / MICROS_PER_HOUR),
        F.floor(micros_of_day % MICROS_PER_HOUR / MICROS_PER_MINUTE),
        F.floor(micros_of_day % MICROS_PER_MINUTE / MICROS_PER_SECOND),
        micros_of_day % MICROS_PER_SECOND,
    )
    return F.replace(formatted, F.lit(".000000"))


def time_bucket(timestamp: Column | str, width_micros: int) -> Column:
    """Return the timestamp's bucket index, for buckets of ``width_micros`` from the Unix epoch."""
    micros = F.unix_micros(timestamp)
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(width_micros)), F.lit(width_micros)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's calendar date in UTC."""
    return F.date_from_unix_date(time_bucket(timestamp, MICROS_PER_DAY).cast("int"))


def utc_midnight(iso_date: str) -> Column:
    """Return a timestamp literal for 00:00 UTC on a YYYY-MM-DD date."""
    return F.lit(datetime.combine(date.fromisoformat(iso_date), time(), timezone.utc))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, truncated towards zero."""
    return F.call_function(
        "div", F.unix_micros(end) - F.unix_micros(start), F.lit(MICROS_PER_SECOND)
    )


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR
