"""Column expressions for user records."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelrank.schemas import USERS

# Plausible range for a user's age, in years.
MIN_AGE = 1
MAX_AGE = 120


def is_complete_user() -> Column:
    """Check whether every column of a user row is non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in USERS.names))


def is_plausible_age(age: Column) -> Column:
    """Check whether an age is in range, which rules out zero, negative values and birth years."""
    return age.between(MIN_AGE, MAX_AGE)


def age_decade(age: Column) -> Column:
    """Round an age down to a multiple of ten, or return null if it is implausible."""
    return F.when(is_plausible_age(age), age - age % 10)
