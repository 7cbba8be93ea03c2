"""Timestamp text parsing and calendar attributes.

Order dates and survey answer times arrive as text.  Three layouts are
accepted, after trimming outer white space:

* ``YYYY-MM-DD HH:MM:SS``
* ``YYYY-MM-DDTHH:MM:SS``
* ``YYYY-MM-DD`` (read as midnight)

Any other layout, and impossible dates such as ``0000-00-00`` or
``2023-02-31``, are unparseable.  Parsing is built from a regular expression
and ``try_make_timestamp_ntz`` so that it is independent of the session time
zone and of the datetime parser policy.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType, TimestampNTZType, TimestampType

from almacen.functions.numbers import strip_outer_space

TIMESTAMP_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:([ T])([0-9]{2}):([0-9]{2}):([0-5][0-9]))?\z"
# The same layouts with optional fractional seconds (up to microseconds).
TIMESTAMP_TEXT_FRACTION = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:([ T])([0-9]{2}):([0-9]{2}):([0-5][0-9](?:\.[0-9]{1,6})?))?\z"
)

# Capitalised Spanish month names, January to December.
SPANISH_MONTHS = (
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
)


def parse_timestamp_text(col: Column, *, fraction: bool = False) -> Column:
    """Lenient parse of timestamp text to ``timestamp_ntz``; null when unparseable.

    The layout is checked once with a regular expression; its fields then
    sit at fixed positions.  With ``fraction``, seconds may carry up to six
    decimals.
    """
    pattern = TIMESTAMP_TEXT_FRACTION if fraction else TIMESTAMP_TEXT
    text = strip_outer_space(col.cast(StringType()))

    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).try_cast("int")

    has_time = F.length(text) > 10
    hour = F.when(has_time, part(12, 2)).otherwise(F.lit(0))
    minute = F.when(has_time, part(15, 2)).otherwise(F.lit(0))
    second = F.when(has_time, F.substring(text, 18, 9).try_cast("decimal(16,6)")).otherwise(
        F.lit(0).cast("decimal(16,6)")
    )
    made = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), hour, minute, second)
    return F.when(text.rlike(pattern), made)


def timestamp_of(col: Column, source_type: DataType | None, *, fraction: bool = False) -> Column:
    """A ``timestamp_ntz`` for a column that may be text or already typed."""
    if isinstance(source_type, TimestampNTZType):
        return col
    if isinstance(source_type, (TimestampType, DateType)):
        return col.cast(TimestampNTZType())
    return parse_timestamp_text(col, fraction=fraction)


def timestamp_form(col: Column) -> Column:
    """Classify raw timestamp text: datetime, datetime_t, date, null or unparseable."""
    text = strip_outer_space(col.cast(StringType()))
    sep = F.substring(text, 11, 1)
    parsed = parse_timestamp_text(col)
    return (
        F.when(col.isNull(), F.lit("null"))
        .when(parsed.isNull(), F.lit("unparseable"))
        .when(sep == " ", F.lit("datetime"))
        .when(sep == "T", F.lit("datetime_t"))
        .otherwise(F.lit("date"))
    )


def date_key(day: Column) -> Column:
    """Integer ``YYYYMMDD`` key of a date or timestamp; null for null."""
    d = F.to_date(day)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def year_month(day: Column) -> Column:
    """``YYYY-MM`` label of a date or timestamp."""
    return F.date_format(day, "yyyy-MM")


def is_weekend(day: Column) -> Column:
    """Saturday or Sunday; a null date gives false."""
    return F.coalesce(F.weekday(day) >= 5, F.lit(False))


def day_of_week(day: Column) -> Column:
    """Day of week with Monday 1 through Sunday 7."""
    return (F.weekday(day) + 1).cast("int")


def spanish_month_name(day: Column) -> Column:
    """Capitalised Spanish month name of a date."""
    names = F.array(*[F.lit(m) for m in SPANISH_MONTHS])
    return F.element_at(names, F.month(day))


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts; impossible dates give null."""
    return F.to_date(F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)))
