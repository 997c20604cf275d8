"""Type tokens, validity guards and typed conversion of raw text columns.

A registered column carries one of nine type tokens. Raw values arrive as text; a value is valid for
its token when it matches the token's grammar AND Spark can convert it (``try_cast``). Spark's own
cast alone is too lenient for intake (it takes ``2026`` as a date, ``1.5d`` as a double and
``10:00`` as a timestamp) and too strict for booleans (it rejects ``on``/``off``), hence the grammar.
A NULL or blank value (blank = empty after trimming spaces) never fails a guard.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

# The nine type tokens a registered column may carry.
TOKENS = (
    "text",
    "int",
    "nonneg_int",
    "bigint",
    "numeric",
    "unit_interval",
    "boolean",
    "date",
    "timestamptz",
)

NUMERIC_TYPE = DecimalType(38, 18)

SPARK_TYPES: dict[str, DataType] = {
    "text": StringType(),
    "int": IntegerType(),
    "nonneg_int": IntegerType(),
    "bigint": LongType(),
    "numeric": NUMERIC_TYPE,
    "unit_interval": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamptz": TimestampType(),
}

# Tokens whose values are numbers; such columns may not serve as keys.
NUMERIC_TOKENS = ("int", "nonneg_int", "bigint", "numeric", "unit_interval")

# Grammar of each value class; white space around the value is allowed.
INT_RE = r"^\s*[+-]?[0-9]+\s*$"
NUM_RE = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
BOOL_RE = r"^\s*(?i:t|tr|tru|true|f|fa|fal|fals|false|y|ye|yes|n|no|on|of|off|1|0)\s*$"
DATE_RE = r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\s*$"
TS_RE = (
    r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
    r"([T ][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}(:[0-9]{2})?)?)?\s*$"
)


def spark_type(token: str) -> DataType:
    """Spark type of a token; unknown tokens are text."""
    return SPARK_TYPES.get(token, StringType())


def is_blank(c: Column) -> Column:
    """NULL, or empty after trimming spaces."""
    return c.isNull() | (F.trim(c) == F.lit(""))


def _conv(c: Column, t: str) -> Column:
    return F.trim(c).try_cast(t)


def well_formed(c: Column, token: str) -> Column:
    """True when the non-NULL text ``c`` is a valid value of ``token`` (blank handling excluded)."""
    if token in ("int", "nonneg_int"):
        ok = c.rlike(INT_RE) & _conv(c, "int").isNotNull()
        if token == "nonneg_int":
            ok = ok & (_conv(c, "int") >= 0)
        return ok
    if token == "bigint":
        return c.rlike(INT_RE) & _conv(c, "bigint").isNotNull()
    if token == "numeric":
        return c.rlike(NUM_RE) & _conv(c, "decimal(38,18)").isNotNull()
    if token == "unit_interval":
        d = _conv(c, "double")
        return c.rlike(NUM_RE) & d.isNotNull() & (d >= 0) & (d <= 1)
    if token == "boolean":
        return c.rlike(BOOL_RE)
    if token == "date":
        return c.rlike(DATE_RE) & _conv(c, "date").isNotNull()
    if token == "timestamptz":
        return c.rlike(TS_RE) & _conv(c, "timestamp").isNotNull()
    return F.lit(True)


def valid_as(c: Column, token: str) -> Column:
    """Never NULL: true when ``c`` is NULL, blank, or a valid value of ``token``."""
    if token not in TOKENS or token == "text":
        return F.lit(True)
    return is_blank(c) | F.coalesce(well_formed(c, token), F.lit(False))


def bool_value(c: Column) -> Column:
    """Boolean of a valid boolean text: starts with t, y or 1, or equals on."""
    v = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.when(v == "", F.lit(None).cast("boolean")).otherwise(
        v.startswith("t") | v.startswith("y") | v.startswith("1") | (v == "on")
    )


def cast_to(c: Column, token: str) -> Column:
    """Typed value of a valid text: text stays as given; otherwise trimmed, blank to NULL, converted."""
    if token not in TOKENS or token == "text":
        return c
    if token == "boolean":
        return bool_value(c)
    v = F.nullif(F.trim(c), F.lit(""))
    if token == "numeric":
        return v.try_cast(NUMERIC_TYPE)
    if token == "unit_interval":
        return v.try_cast("double")
    if token == "timestamptz":
        return v.try_cast("timestamp")
    return v.try_cast(spark_type(token))


def type_name(token: str) -> str:
    """Spark SQL type name of a token, as shown in layer schemas."""
    return spark_type(token).simpleString()
