"""Pay and number rules as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def annual_reward(salary: Column, pct: Column) -> Column:
    """Yearly pay with a bonus: ``(1 + pct/100) * 12 * salary``, exact decimal.

    Null when salary or pct is null or negative, rather than an error.
    """
    pct_dec = pct.cast("decimal(10,4)")
    factor = (F.lit(1).cast("decimal(10,4)") + pct_dec / F.lit(100)) * F.lit(12)
    reward = (factor * salary).cast("decimal(38,6)")
    valid = salary.isNotNull() & pct.isNotNull() & (salary >= 0) & (pct >= 0)
    return F.when(valid, reward)


def is_even_number(value: Column) -> Column:
    """A whole number divisible by 2 (zero and negatives included); null for null."""
    return value % 2 == 0


def parity_verdict(even_count: Column, odd_count: Column) -> Column:
    """TRUE when evens win, FALSE when odds win, else EQUAL."""
    return F.when(even_count > odd_count, F.lit("TRUE")).when(odd_count > even_count, F.lit("FALSE")).otherwise(F.lit("EQUAL"))
