"""Customer profile transformations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    md5,
    regexp_extract,
    when,
    year,
)

from tillhouse.functions.times import parse_time, utc_day
from tillhouse.operators.screen import RowFilter

# The one-letter gender codes, the default for missing birth dates, and the age bands used by
# the customer dashboard (bounds are inclusive).
GENDER_CODES = {"m": "Male", "f": "Female"}
DEFAULT_BIRTH_DATE = "2000-01-01"
AGE_BANDS = ((18, 28), (29, 38), (39, 48), (49, 58), (59, 70))
OTHER_AGE_GROUP = "Other"

CUSTOMER_ROW_FILTER = RowFilter(required=("customer_id",), unique=False)


def clean_customers(
    raw: DataFrame, as_of: date, impute_gender: bool = True
) -> DataFrame:
    """Drop rows without an id, expand gender codes, parse dates, and add age and age group.

    `age` is the age the customer turns in the year of `as_of`.
    """
    gender = expand_gender_code("gender")
    if impute_gender:
        gender = coalesce(gender, imputed_gender("customer_id"))
    return (
        CUSTOMER_ROW_FILTER.kept(raw)
        .withColumns(
            {
                "gender": gender,
                "date_of_birth": parse_time(
                    coalesce("date_of_birth", lit(DEFAULT_BIRTH_DATE))
                ),
                "signup_date": parse_time("signup_date"),
            }
        )
        .withColumn("age", as_of.year - year(utc_day("date_of_birth")))
        .withColumn("age_group", age_group("age"))
    )


def expand_gender_code(gender_col: str) -> Column:
    """Map a one-letter gender code to its label, ignoring case and a trailing line break."""
    code = lower(regexp_extract(gender_col, r"^(\w)$", 1))
    labels = [when(code == letter, label) for letter, label in GENDER_CODES.items()]
    return coalesce(*labels, gender_col)


def imputed_gender(id_col: str) -> Column:
    """Impute gender with a 50/50 split on the id's hash, so reruns and retries are deterministic."""
    is_lower_half = md5(col(id_col).cast("string")) < "8"
    return when(is_lower_half, GENDER_CODES["m"]).otherwise(GENDER_CODES["f"])


def age_group(age_col: str) -> Column:
    """Return the age band label for `age_col`."""
    labels = [
        when(col(age_col).between(low, high), f"{low}-{high}")
        for low, high in AGE_BANDS
    ]
    return coalesce(*labels, lit(OTHER_AGE_GROUP))
