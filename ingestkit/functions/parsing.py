"""Strict typing of text fields.

Spark's CSV reader types leniently: it accepts ``1,204.50`` as a decimal and a bare date as a
timestamp.  A landing load must instead keep only values in their type's plain form and turn
everything else into null, so files are read as text and typed here with JVM-side expressions
that stay inside whole-stage code generation.

Plain forms:

* integers: optional sign and digits;
* DECIMAL(p, s): optional sign, digits, optional point and at most ``s`` fraction digits;
* DATE: ``yyyy-MM-dd``;
* TIMESTAMP: ``yyyy-MM-dd HH:mm:ss``, or ``yyyy-MM-ddTHH:mm:ss`` with an optional fraction,
  read as UTC;
* floating point: decimal or scientific notation;
* BOOLEAN: ``true``/``false`` in any case.

An empty field is null for every type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# \z is the very end of a value; $ would also match before a final line break
INTEGER_FORM = r"^[+-]?[0-9]+\z"
DATE_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)\z"
FLOAT_FORM = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
BOOLEAN_FORM = r"^(?i)(true|false)\z"


def decimal_form(scale: int) -> str:
    if scale == 0:
        return r"^[+-]?[0-9]+\.?\z"
    return r"^[+-]?[0-9]+(\.[0-9]{0," + str(scale) + r"})?\z"


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a validated timestamp text as a UTC instant, whatever the session time zone."""
    normalized = F.regexp_replace(text, "T", " ")
    # keep at most microsecond precision: Spark timestamps hold microseconds
    normalized = F.regexp_extract(normalized, r"^([^.]*(\.[0-9]{1,6})?)", 1)
    return F.try_to_timestamp(
        F.concat(normalized, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX")
    )


def strict_cast(text: Column, dtype: T.DataType) -> Column:
    """Type one text field, null when it is empty or not in the type's plain form."""
    if isinstance(dtype, T.StringType):
        return F.when(text != "", text)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.when(text.rlike(INTEGER_FORM), text.try_cast(dtype))
    if isinstance(dtype, T.DecimalType):
        return F.when(text.rlike(decimal_form(dtype.scale)), text.try_cast(dtype))
    if isinstance(dtype, T.DateType):
        return F.when(text.rlike(DATE_FORM), F.try_to_date(text, "yyyy-MM-dd"))
    if isinstance(dtype, T.TimestampType):
        return F.when(text.rlike(TIMESTAMP_FORM), parse_utc_timestamp(text))
    if isinstance(dtype, T.TimestampNTZType):
        ts = F.regexp_replace(text, "T", " ")
        return F.when(text.rlike(TIMESTAMP_FORM), ts.try_cast(T.TimestampNTZType()))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(text.rlike(FLOAT_FORM), text.try_cast(dtype))
    if isinstance(dtype, T.BooleanType):
        return F.when(text.rlike(BOOLEAN_FORM), F.lower(text) == "true")
    return F.when(text != "", text.try_cast(dtype))


def fails_type(text: Column, dtype: T.DataType) -> Column:
    """True when a non-empty field does not type: the test used to quarantine lines."""
    return (text.isNotNull() & (text != "")) & strict_cast(text, dtype).isNull()
