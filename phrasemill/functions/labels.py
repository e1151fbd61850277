"""Sentiment labels. Each rating has a label for each of two political parties and one for a leader, the main target."""

from pyspark.sql import Column
from pyspark.sql.functions import col

TARGETS = ("labeldem", "labelgop", "labeldjt")
MAIN_TARGET = "labeldjt"

# Valid label values for raters to assign.
POSITIVE = 1
NEUTRAL = 0
NEGATIVE = -1
NOT_RATED = -99

TASKS = ("positive", "negative")


def flags(label: str = MAIN_TARGET) -> dict[str, Column]:
    """Return boolean ``positive`` and ``negative`` training labels. Both are false for other values, including null."""
    return {
        "positive": col(label).eqNullSafe(POSITIVE),
        "negative": col(label).eqNullSafe(NEGATIVE),
    }


def in_domain(label: str) -> Column:
    """Check whether the label is one of the four valid values. Null evaluates to false."""
    return col(label).isin(POSITIVE, NEUTRAL, NEGATIVE, NOT_RATED).eqNullSafe(True)
