"""Typed reads of text values.

Change images carry every value as text.  A number is read from the text
trimmed of spaces; anything that is not a plain decimal literal of the
wanted type (empty, ``N/A``, ``12abc``, out of range) becomes null instead
of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _trim_spaces(c: Column) -> Column:
    return F.trim(c)


def text_to_long(c: Column) -> Column:
    t = _trim_spaces(c)
    return F.when(t.rlike(_INTEGER), t.try_cast("bigint"))


def text_to_int(c: Column) -> Column:
    t = _trim_spaces(c)
    return F.when(t.rlike(_INTEGER), t.try_cast("int"))


def text_to_double(c: Column) -> Column:
    t = _trim_spaces(c)
    v = t.try_cast("double")
    return F.when(t.rlike(_DECIMAL) & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def text_as(c: Column, spark_type: str) -> Column:
    """Read text ``c`` as ``spark_type`` (bigint, int, double or string)."""
    if spark_type == "bigint":
        return text_to_long(c)
    if spark_type == "int":
        return text_to_int(c)
    if spark_type == "double":
        return text_to_double(c)
    if spark_type == "string":
        return c
    raise ValueError(f"unsupported type {spark_type}")


def parse_ddl(ddl: str) -> list[tuple[str, str]]:
    """``"a bigint, b string"`` -> ``[("a", "bigint"), ("b", "string")]``."""
    out = []
    for part in ddl.split(","):
        name, typ = part.strip().split()
        out.append((name, typ))
    return out
