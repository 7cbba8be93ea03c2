"""Parsing of numeric text.

Raw order lines carry their measures as text typed by people and upstream
systems: outer spaces, ``1,5``, ``n/a``, ``NaN`` and spreadsheet errors all
occur.  Only a plain decimal number is accepted; everything else is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, NumericType, StringType

# A plain decimal number: optional sign, digits, optionally a point and digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


# The white space characters removed from the ends of text: space, tab, new
# line, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_outer_space(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, new lines)."""
    return F.btrim(col, F.lit(WHITE_SPACE))



def parse_decimal(col: Column, precision: int, scale: int, source_type: DataType | None = None) -> Column:
    """Parse text as ``decimal(precision, scale)``, rounding half up.

    Text that is not a plain decimal number, or that does not fit, gives
    null and never fails the job.  Columns that are already numeric are
    cast (also without failing).
    """
    target = DecimalType(precision, scale)
    if source_type is not None and isinstance(source_type, NumericType):
        return col.try_cast(target)
    text = strip_outer_space(col.cast(StringType()))
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(target))


def parse_long(col: Column, source_type: DataType | None = None) -> Column:
    """Parse an identifier.  ``1.0`` is 1; fractions and junk give null."""
    if source_type is not None and isinstance(source_type, NumericType):
        as_dec = col.try_cast(DecimalType(38, 10))
    else:
        text = strip_outer_space(col.cast(StringType()))
        as_dec = F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(DecimalType(38, 10)))
    return F.when(as_dec == F.floor(as_dec), as_dec.try_cast("bigint"))


def parse_int(col: Column, source_type: DataType | None = None) -> Column:
    """Parse a small integer the way :func:`parse_long` parses ids."""
    return parse_long(col, source_type).try_cast("int")
