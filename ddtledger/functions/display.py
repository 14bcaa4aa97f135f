"""Display formats of the reports and text exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def grouped_int(value: Column) -> Column:
    """An integer with ',' between groups of three digits: 12500 -> '12,500'."""
    return F.format_number(value.cast("long"), 0)


def grouped_float(value: Column) -> Column:
    """A number with two decimals and ',' between groups of three digits: '1,234.50'.

    Halves of its shortest decimal form are rounded away from zero; NULL for NaN and infinity."""
    finite = F.abs(value) < float("inf")  # NaN is greater than all other values
    return F.when(finite, F.format_number(F.round(value, 2), 2))


def day_month(value: Column) -> Column:
    """A date as 'dd/MM'."""
    return F.date_format(value, "dd/MM")


def full_date(value: Column) -> Column:
    """A date as 'dd/MM/yyyy'."""
    return F.date_format(value, "dd/MM/yyyy")


def date_time(value: Column) -> Column:
    """A timestamp as 'dd/MM/yyyy H:mm:ss' (hour without leading zero, no fraction)."""
    return F.date_format(value, "dd/MM/yyyy H:mm:ss")


def formatted(df: DataFrame) -> DataFrame:
    """Every column as display text chosen by its type; NULL becomes ''."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            text = grouped_int(c)
        elif isinstance(field.dataType, T.FloatType):  # by way of its shortest decimal form
            text = grouped_float(c.cast("string").cast("double"))
        elif isinstance(field.dataType, (T.DoubleType, T.DecimalType)):
            text = grouped_float(c)
        elif field.dataType.typeName().startswith("time("):  # a time of day: 'H:mm:ss'
            text = F.regexp_replace(F.substring(c.cast("string"), 1, 8), "^0", "")
        elif isinstance(field.dataType, T.DateType):
            text = full_date(c)
        elif isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            text = date_time(c)
        else:
            text = c.cast("string")
        cols.append(F.coalesce(text, F.lit("")).alias(field.name))
    return df.select(cols)
