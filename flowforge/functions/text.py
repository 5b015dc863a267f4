"""Text rules of the flow exports: header names, blanks, the benign label and number formatting."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields that hold only white space (spaces, tabs, line breaks) count as blank.
BLANK_PATTERN = r"^\s*$"

# The canonical spelling of the benign class.
CANONICAL_BENIGN = "Benign"

# Identifier columns dropped before deduplication, by normalised name; the destination port stays.
IDENTIFIER_COLUMNS = ("FLOW_ID", "SRC_IP", "SRC_PORT", "DST_IP", "TIMESTAMP")


def normalize_name(name: str) -> str:
    """Trim surrounding white space, turn each space and '/' into '_', upper-case. Dots survive."""
    return re.sub(r"[ /]", "_", name.strip()).upper()


def normalize_name_col(col: Column) -> Column:
    """normalize_name as a column expression."""
    return F.upper(F.regexp_replace(F.regexp_replace(col, r"^\s+|\s+$", ""), r"[ /]", "_"))


def is_blank(col: Column) -> Column:
    """True for empty or white-space-only strings; null for null."""
    return col.rlike(BLANK_PATTERN)


def canonical_label(col: Column) -> Column:
    """'Benign' for any label equal to 'benign' after trimming and case-folding; other labels unchanged."""
    trimmed = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.when(F.lower(trimmed) == F.lit("benign"), F.lit(CANONICAL_BENIGN)).otherwise(col)
