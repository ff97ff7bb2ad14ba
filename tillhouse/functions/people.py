"""Column expressions for customer names and ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age groups as (label, exclusive upper bound). Null ages fall into LAST_AGE_GROUP.
AGE_GROUPS = (("Teens", 18), ("Young Adults", 35), ("Middle-Aged Adults", 50))
LAST_AGE_GROUP = "Senior Adults"


def get_name_part(full_name: Column | str, index: int) -> Column:
    """Split a name on each space and return the token at the zero-based ``index``; null if out of range."""
    return F.get(F.split(full_name, " ", index + 2), index)


def clean_name(full_name: Column | str) -> Column:
    """Lowercase and trim a name, and collapse repeated spaces."""
    return F.regexp_replace(F.trim(F.lower(full_name)), " {2,}", " ")


def age_in_year(year: Column | int, birthdate: Column | str = "birthdate") -> Column:
    """Return the age a person reaches during the given calendar year."""
    return F.lit(year) - F.year(birthdate)


def age_group(age: Column) -> Column:
    """Map an age to its age group label."""
    cases = [F.when(age < upper_bound, label) for label, upper_bound in AGE_GROUPS]
    return F.coalesce(*cases, F.lit(LAST_AGE_GROUP))
