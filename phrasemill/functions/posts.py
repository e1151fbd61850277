"""Id, author and date expressions for forum posts. Dates are in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    left,
    length,
    lit,
    nullif,
    regexp_replace,
)

COMMENT_PREFIX = "t1_"
DELETED_AUTHOR = "[deleted]"
SECONDS_PER_DAY = 86_400


def submission_id(link_id_col: str = "link_id") -> Column:
    """Extract a comment's submission id by stripping any type prefix, such as ``t3_``, from its link id."""
    return regexp_replace(link_id_col, "^t[0-9]_", "").alias("submission_id")


def author_or_null(author_col: str = "author") -> Column:
    """Return the author name, or null for the placeholder shared by all deleted accounts."""
    return nullif(col(author_col), lit(DELETED_AUTHOR)).alias("author")


def utc_day(epoch_col: str = "created_utc") -> Column:
    """Convert Unix epoch seconds to a UTC date."""
    return date_from_unix_date(
        floor(col(epoch_col) / SECONDS_PER_DAY).cast("int")
    ).alias("utc_day")


def utc_month(epoch_col: str = "created_utc") -> Column:
    """Convert Unix epoch seconds to a UTC year-month string, such as ``2024-02``."""
    return format_year_month(utc_day(epoch_col))


def format_year_month(date: Column) -> Column:
    """Format a date as a year-month string, such as ``2024-02``."""
    date_str = date.cast("string")
    return left(date_str, length(date_str) - len("-01")).alias("utc_month")
