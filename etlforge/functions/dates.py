"""Date helpers for business dates kept as text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def mdy_date(c: Column) -> Column:
    """``MM-dd-yyyy`` text as a calendar date; any other form gives null."""
    return F.when(c.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"),
                  F.try_to_date(c, "MM-dd-yyyy"))


def date_from_path(path: Column) -> Column:
    """The first ``yyyy-MM-dd`` folder name in a landing path, as a date."""
    text = F.regexp_extract(path, r"(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/", 2)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))
