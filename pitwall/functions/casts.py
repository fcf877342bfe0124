"""Typed reads of raw text: strict and lenient casts, JSON decoding.

A *strict* cast fails the job on text that does not parse; a *lenient* cast
gives null.  Both behave the same whether or not the session runs in ANSI
mode, because strictness is expressed with ``raise_error`` rather than left to
the cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient(c: Column | str, type_: str | DataType) -> Column:
    """Cast text; bad input gives null."""
    return _col(c).try_cast(type_)


def strict(c: Column | str, type_: str | DataType, what: str) -> Column:
    """Cast text; non-null text that does not parse fails the job with ``what`` in the message."""
    text = _col(c)
    value = text.try_cast(type_)
    type_name = type_ if isinstance(type_, str) else type_.simpleString()
    message = F.concat(
        F.lit(f"cannot read {what} as {type_name}: '"), text.cast("string"), F.lit("'")
    )
    return F.when(text.isNotNull() & value.isNull(), F.raise_error(message)).otherwise(value)


def json_struct(c: Column | str, schema: StructType | str) -> Column:
    """Decode JSON text by a partial schema; malformed JSON fails the job.

    Only the fields named in ``schema`` are decoded, so keep schemas minimal.
    """
    return F.from_json(_col(c), schema, {"mode": "FAILFAST"})
