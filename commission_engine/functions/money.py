"""Money arithmetic.

Measures are stored as doubles, but commission is computed in
``decimal(18,4)`` so that sums do not depend on summation order; results are
returned as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"
# Type of a sum of money.
MONEY_SUM = "decimal(28,4)"
# Deal type whose events pay raw earnings only, whatever the formula says.
FIXED_DEAL = "FIXED 0"


def money(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(MONEY)


def floor_at_zero(total: Column) -> Column:
    """A negative total becomes 0; NULL stays NULL."""
    return F.when(total < 0, F.lit(0).cast(MONEY)).otherwise(total)


def as_double(c: Column) -> Column:
    return c.cast("double")


def row_commission(raw: Column, clicks: Column, deal_type: Column, add_amount: Column,
                   has_plus_clicks: Column, clicks_multiplier: Column) -> Column:
    """Commission of one tracked event under one deal (decimal).

    1. deal type ``FIXED 0``: raw earnings;
    2. plus-clicks deals: raw + add amount + clicks x multiplier, NULLs as 0;
    3. otherwise raw + add amount, NULL propagating.
    """
    zero = F.lit(0).cast(MONEY)
    raw_m, clicks_m = money(raw), money(clicks)
    add_m = money(add_amount)
    return (F.when(deal_type == FIXED_DEAL, raw_m)
            .when(has_plus_clicks,
                  F.coalesce(raw_m, zero) + F.coalesce(add_m, zero)
                  + F.coalesce(clicks_m, zero) * F.coalesce(clicks_multiplier, F.lit(0)))
            .otherwise(raw_m + add_m))
