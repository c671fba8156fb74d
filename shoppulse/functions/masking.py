"""Masking of personal data before it is stored."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The stored phone keeps its first four characters followed by exactly seven asterisks.
PHONE_KEEP = 4
PHONE_MASK = "*******"


def mask_phone(tel: Column) -> Column:
    """First four characters (fewer if shorter) plus seven asterisks; null stays null."""
    return F.concat(F.substring(tel, 1, PHONE_KEEP), F.lit(PHONE_MASK))
