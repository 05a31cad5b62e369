"""Age banding rules as native column expressions (no Python UDF)."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def band_age_three(age: Column) -> Column:
    """'Children' below 13 (negatives included), 'Teen' from 13 to 18,
    'Adults' above 18, null for a null age."""
    return (F.when(age < 13, F.lit("Children"))
             .when(age <= 18, F.lit("Teen"))
             .when(age.isNotNull(), F.lit("Adults")))


def band_age_two(age: Column) -> Column:
    """'Adult' above 18, 'Child' at 18 or below, null for a null age."""
    return F.when(age > 18, F.lit("Adult")).when(age.isNotNull(), F.lit("Child"))
