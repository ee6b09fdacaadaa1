"""Declared feeds: what each delivered CSV file holds.

Event feeds are appended and each file is a delivery; lookup feeds are
replaced whole by a new delivery. A feed's payload columns are named as the
loader binds them (snake case), measures are doubles and everything else is
text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Feed:
    name: str                 # feed name, also the ``source`` column value
    table: str                # table of delivered lines, one row per line
    columns: tuple[str, ...]  # payload columns in file order
    measures: tuple[str, ...]  # double columns
    amount: str | None = None  # money measure summarised per delivery
    optional: bool = False     # a missing feed gives zero rows, not an error
    kind: str = "event"        # "event" (appended) or "lookup" (replaced)

    def payload_schema(self) -> T.StructType:
        return T.StructType([
            T.StructField(c, T.DoubleType() if c in self.measures else T.StringType())
            for c in self.columns])

    def table_schema(self) -> T.StructType:
        """Schema of the delivered-lines table: payload plus delivery columns."""
        return T.StructType(
            [T.StructField("filename", T.StringType()),
             T.StructField("landed_at", T.TimestampNTZType())]
            + list(self.payload_schema().fields))


ROUTY = Feed("routy", "traffic_rows",
             ("date", "marketing_source", "operator", "country", "country_code",
              "raw_earnings", "visits", "signups"),
             ("raw_earnings", "visits", "signups"), amount="raw_earnings")
MANUAL = Feed("manual", "manual_rows",
              ("date", "marketing_source", "operator", "raw_earnings", "visits", "signups"),
              ("raw_earnings", "visits", "signups"), amount="raw_earnings", optional=True)
SCRAPERS = Feed("scrapers", "scraper_rows",
                ("date", "marketing_source", "operator", "country", "total_earnings", "visits"),
                ("total_earnings", "visits"), amount="total_earnings")
VOLUUM = Feed("voluum", "click_rows", ("date", "voluum_brand", "clicks"), ("clicks",),
              amount="clicks")
DEALS = Feed("deals", "deal_terms", ("marketing_source", "deal", "comments"), (),
             kind="lookup")
VOLUUM_MAPPER = Feed("voluum_mapper", "brand_map", ("voluum_brand", "marketing_source"), (),
                     kind="lookup")
CENTRAL_MAPPING = Feed("central_mapping", "operator_map", ("variants", "std_operator", "country"),
                       (), kind="lookup")

EVENT_FEEDS = (ROUTY, MANUAL, SCRAPERS, VOLUUM)
LOOKUP_FEEDS = (DEALS, VOLUUM_MAPPER, CENTRAL_MAPPING)
ALL_FEEDS = EVENT_FEEDS + LOOKUP_FEEDS
FEEDS_BY_NAME = {f.name: f for f in ALL_FEEDS}
