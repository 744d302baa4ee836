"""Text expressions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all, translate, trim

from tillhouse.functions.columns import ColumnOrName


def normalize_label(text: ColumnOrName) -> Column:
    """Trim a label and lowercase its ASCII letters, leaving other letters unchanged."""
    return translate(trim(text), ascii_uppercase, ascii_lowercase)


def extract_words(text: ColumnOrName) -> Column:
    """Lowercase the text, then tokenize it into words of consecutive Unicode letters, in order."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)
