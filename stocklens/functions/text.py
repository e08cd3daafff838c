"""Text normalization for matching manually entered codes and names."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_extract_all,
    translate,
    trim,
)


def normalize_product_code(code_col: str) -> Column:
    """Trim a product code and uppercase its ASCII letters. Return null if the result is empty."""
    return nullif(translate(trim(code_col), ascii_lowercase, ascii_uppercase), lit(""))


def tokenize_name(name_col: str) -> Column:
    """Extract the words that start with a letter, after removing double quotes and lowercasing ASCII letters."""
    normalized = translate(
        coalesce(name_col, lit("")), ascii_uppercase + '"', ascii_lowercase
    )
    return regexp_extract_all(normalized, lit(r"(?U)\b\p{L}\w*"), 0)
