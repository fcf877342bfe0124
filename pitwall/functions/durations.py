"""Duration columns: parsing clock text and converting to and from numbers.

Durations are stored as ``INTERVAL DAY TO SECOND`` (microsecond precision).
Every conversion here is exact decimal or integer arithmetic, so a lap time
written ``1:02.026`` is 62,026 ms and never 62,025.999.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.functions.text import strip_outer_space

# One unsigned decimal number: "31", "31.295", "31." or ".5".
_NUMBER = r"(\d+(\.\d*)?|\.\d+)"
# Seconds, minutes:seconds or hours:minutes:seconds, each part a decimal number.
CLOCK_PATTERN = rf"^{_NUMBER}(:{_NUMBER}){{0,2}}$"
DECIMAL_SECONDS_PATTERN = rf"^{_NUMBER}$"

_SECONDS = "decimal(24,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_clock_text(c: Column | str) -> Column:
    """True when the text (outer white space ignored) is ``S.f``, ``M:S.f`` or ``H:M:S.f``."""
    return strip_outer_space(_col(c)).rlike(CLOCK_PATTERN)


def clock_seconds(c: Column | str) -> Column:
    """Clock text to exact decimal seconds; null unless ``is_clock_text``.

    With two parts the first is minutes, with three the first is hours.
    """
    text = strip_outer_space(_col(c))
    parts = F.split(text, ":")

    def from_end(i: int) -> Column:
        value = F.try_element_at(parts, F.lit(-i)).try_cast(_SECONDS)
        return F.coalesce(value, F.lit(0).cast(_SECONDS))

    total = from_end(1) + from_end(2) * 60 + from_end(3) * 3600
    return F.when(text.rlike(CLOCK_PATTERN), total.cast(_SECONDS))


def _usual_clock_digits(text: Column) -> Column:
    """The six digits of ``M:SS.fff`` as a number; below 100,000 or null if one is missing."""
    digits = F.concat(F.substring(text, 1, 1), F.substring(text, 3, 2), F.substring(text, 6, 3))
    return digits.try_cast("int")


def _is_usual_clock(text: Column) -> Column:
    """True for the form of nearly all lap times, ``M:SS.fff`` of a minute or more."""
    marks = (F.length(text) == 8) & (F.substring(text, 2, 1) == ":") & (F.substring(text, 5, 1) == ".")
    return marks & (_usual_clock_digits(text) >= 100000)


def is_canonical_clock(c: Column | str) -> Column:
    """True for ``M:SS.fff`` with under 60 seconds, the one such text of its duration; false for null."""
    text = _col(c)
    return F.coalesce(_is_usual_clock(text) & (F.substring(text, 3, 1) < "6"), F.lit(False))


def _usual_clock_millis(text: Column) -> Column:
    digits = _usual_clock_digits(text)
    return digits - F.call_function("div", digits, F.lit(100000)) * 40000


def clock_millis(c: Column | str) -> Column:
    """Clock text to whole milliseconds, truncated; null unless ``is_clock_text``."""
    text = _col(c)
    usual = _usual_clock_millis(text).cast("bigint")
    return F.when(_is_usual_clock(text), usual).otherwise((clock_seconds(text) * 1000).cast("bigint"))


def seconds_to_duration(seconds: Column) -> Column:
    """Exact decimal seconds to a duration; null stays null."""
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)"))


def parse_clock_duration(c: Column | str) -> Column:
    """Clock text ``S.f`` / ``M:S.f`` / ``H:M:S.f`` to a duration.

    Empty, null, four or more parts or any non-numeric part give null. The usual form is read with
    whole numbers, which is several times as fast as decimals.
    """
    text = _col(c)
    usual = F.expr("INTERVAL '0.001' SECOND") * _usual_clock_millis(text)
    return F.when(_is_usual_clock(text), usual).otherwise(seconds_to_duration(clock_seconds(text)))


def parse_decimal_seconds(c: Column | str) -> Column:
    """Plain decimal seconds (``25.885``) to a duration; any other form gives null."""
    text = strip_outer_space(_col(c))
    return F.when(
        text.rlike(DECIMAL_SECONDS_PATTERN), seconds_to_duration(text.try_cast(_SECONDS))
    )


def millis_to_duration(c: Column | str) -> Column:
    """Whole milliseconds (number or integer text) to a duration; bad text gives null."""
    millis = _col(c).try_cast("bigint")
    return seconds_to_duration(millis.cast("decimal(20,0)") / 1000)


def micros_to_duration(c: Column | str) -> Column:
    """Whole microseconds to a duration."""
    micros = _col(c).cast("bigint")
    return seconds_to_duration(micros.cast("decimal(20,0)") / 1000000)


def duration_seconds_exact(c: Column | str) -> Column:
    """A duration as exact decimal seconds."""
    return _col(c).cast("interval second").cast(_SECONDS)


def duration_to_millis(c: Column | str) -> Column:
    """Whole milliseconds of a duration, truncated toward zero."""
    return (_col(c) * 1000).cast("interval second").cast("bigint")


def duration_to_micros(c: Column | str) -> Column:
    return (duration_seconds_exact(c) * 1000000).cast("bigint")


def duration_to_seconds(c: Column | str) -> Column:
    """Seconds as a double after cutting the duration to whole milliseconds."""
    return duration_to_millis(c) / 1000.0
