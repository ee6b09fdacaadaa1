"""Commission terms parsed from a deal's free-text formula.

Deal formulas are written by hand, e.g. ``raw + 5 + clicks*2``. Three terms
are read from them with case-sensitive patterns:

* add amount: digits of the first ``+``, any spaces, then digits (else 0);
  ``raw + 2.5`` gives 2;
* plus-clicks flag: whether ``+``, any spaces, then ``clicks`` occurs (NULL
  text stays NULL);
* click multiplier: digits right after the first ``clicks*`` followed by
  digits (else 0).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the three deal terms.
ADD_AMOUNT_PATTERN = r"\+ *(\d+)"
PLUS_CLICKS_PATTERN = r"\+ *clicks"
CLICK_RATE_PATTERN = r"clicks\*(\d+)"


def _first_int(text: Column, pattern: str) -> Column:
    digits = F.regexp_extract(text, pattern, 1)
    return F.coalesce(F.nullif(digits, F.lit("")).try_cast("int"), F.lit(0))


def deal_add_amount(text: Column) -> Column:
    return _first_int(text, ADD_AMOUNT_PATTERN)


def deal_has_clicks(text: Column) -> Column:
    return text.rlike(PLUS_CLICKS_PATTERN)


def deal_click_rate(text: Column) -> Column:
    return _first_int(text, CLICK_RATE_PATTERN)
