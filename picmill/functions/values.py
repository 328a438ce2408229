"""Column expressions for scalar values: numbers, timestamps and string parsing."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR

# Regex for each type's format in metadata strings, ordered from the narrowest type to the widest.
_TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?",
    "timestamp": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}
PARSEABLE_TYPES = tuple(_TYPE_PATTERNS)


def column(value: Column | str) -> Column:
    """Return a ``Column`` for a column name or expression."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def is_finite(number: Column | str) -> Column:
    """Return false for NaN and +/-infinity, and null for null. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def finite(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), column(number))


def fraction_where(condition: Column) -> Column:
    """Aggregate to the fraction of rows matching ``condition``, or null if there are no rows."""
    return F.try_divide(F.count_if(condition), F.count("*"))


def parse_as(text: Column, type_name: str) -> Column:
    """Cast a string to one of ``PARSEABLE_TYPES``, or return null unless its format matches exactly.

    Whitespace is not trimmed, and timestamps are parsed as UTC. Any other type name returns the
    string unchanged.
    """
    if type_name not in _TYPE_PATTERNS:
        return text
    castable = F.concat(text, F.lit("Z")) if type_name == "timestamp" else text
    return F.when(
        text.rlike(rf"\A(?:{_TYPE_PATTERNS[type_name]})\z"),
        castable.try_cast(type_name),
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the hour of the day in UTC, regardless of the session time zone."""
    return (
        F.pmod(F.unix_micros(timestamp), F.lit(_MICROS_PER_DAY)) / _MICROS_PER_HOUR
    ).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the date in UTC, regardless of the session time zone."""
    micros = F.unix_micros(timestamp)
    midnight = micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date(F.round(midnight / _MICROS_PER_DAY).cast("int"))
