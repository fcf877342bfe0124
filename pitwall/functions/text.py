"""Text columns: trimming, surrogate race ids and strict concatenation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters stripped from both ends: the white space class of Java regular
# expressions (blank, tab, line feed, vertical tab, form feed, carriage return).
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_outer_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included.

    Plain ``trim`` only removes blanks; trimming an explicit character set is
    much cheaper than a regular-expression replace.
    """
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def race_id(season: Column | str, round_: Column | str) -> Column:
    """Surrogate race key: season, ``_``, round padded to at least two digits.

    (2023, 5) gives ``2023_05`` and (2023, 100) gives ``2023_100``.
    """
    r = _col(round_).cast("string")
    padded = F.lpad(r, F.greatest(F.length(r), F.lit(2)), F.lit("0"))
    return F.concat(_col(season).cast("string"), F.lit("_"), padded)


def full_name(given: Column | str, family: Column | str) -> Column:
    """Given name, one space, family name; null when either part is null."""
    return F.concat(_col(given), F.lit(" "), _col(family))
