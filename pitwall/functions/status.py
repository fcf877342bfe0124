"""Finishing-status categories by ordered, unanchored text rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six status categories, in the order reports list them.
STATUS_CATEGORIES = ["finished", "lapped", "mechanical", "accident", "disqualified", "other"]

# Ordered rules over the lower-cased status; the first match wins, the rest is "other".
# Each rule is a Java regular expression searched anywhere in the text.
STATUS_RULES: list[tuple[str, str]] = [
    ("finished", r"^finished\z"),
    ("lapped", r"\+\d+ lap"),
    ("disqualified", "disqualified|excluded"),
    ("accident", "accident|collision|damage|spun off"),
    (
        "mechanical",
        "alternator|battery|brake|clutch|cooling|differential|driveshaft|electric|engine"
        "|exhaust|fuel|gearbox|hydraulic|mechanical|oil|overheating|power unit|puncture"
        "|radiator|spark|steering|suspension|technical|throttle|transmission|tyre|water|wheel",
    ),
]


def status_category(status: Column | str, rules: list[tuple[str, str]] = STATUS_RULES) -> Column:
    """Category of a status text; null or unmatched text is ``other``.

    Bare "Lapped" has no "+N lap" and so is ``other``.
    """
    text = F.lower(F.col(status) if isinstance(status, str) else status)
    expr = None
    for label, pattern in rules:
        cond = text.rlike(pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("other"))
