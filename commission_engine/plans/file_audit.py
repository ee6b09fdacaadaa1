"""What became of delivered files: earnings stage by stage, and files sent twice under two names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commission_engine.feeds import EVENT_FEEDS, MANUAL, ROUTY, Feed
from commission_engine.functions.money import as_double, money
from commission_engine.operators.deliveries import current_rows
from commission_engine.plans.cleaned import sql_current
from commission_engine.plans.reports import MONEY_SUM, REPORT_SQL, fact_rows, sum_over_rows, tracked_rows
from commission_engine.plans.star import Silver
from commission_engine.session import durable_dir
from commission_engine.sources.tables import FeedTables

STAGES = ("delivered", "cleaned", "enriched", "fact", "priced")


def _per_file(rows: DataFrame, *more_keys: str) -> DataFrame:
    return rows.groupBy("source", "filename", *more_keys).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(money("raw_earnings")), F.lit(0)).alias("raw"))


def _enriched_per_file(silver: Silver) -> DataFrame:
    """Rows and raw earnings of each tracked file once clicks are attached.

    A traffic row becomes one row for each brand of its source, and one more for each
    further click row of a brand at its time. These are counted, not built.
    """
    mapped = (silver.brand_mapping.where(F.col("marketing_source").isNotNull())
              .groupBy("marketing_source", "voluum_brand").agg(F.count(F.lit(1)).alias("copies")))
    brands = mapped.groupBy("marketing_source").agg(F.sum("copies").alias("brands"))
    clicks = silver.clicks.groupBy("voluum_brand", "event_time").agg(F.count(F.lit(1)).alias("found"))
    further = (mapped.join(clicks, "voluum_brand").groupBy("marketing_source", "event_time")
               .agg(F.sum(F.col("copies") * (F.col("found") - 1)).alias("further")))
    times = F.coalesce("brands", F.lit(1)) + F.coalesce("further", F.lit(0))
    return (_per_file(silver.tracked_traffic, "marketing_source", "event_time")
            .join(brands, "marketing_source", "left").join(further, ["marketing_source", "event_time"], "left")
            .groupBy("source", "filename").agg(F.sum(F.col("rows") * times).alias("rows"),
                                               F.sum(F.col("raw") * times).cast(MONEY_SUM).alias("raw")))


def trace_file_earnings(silver: Silver) -> DataFrame:
    """Rows and raw earnings of each tracked file at every stage from delivery to pricing.

    Shows where rows are dropped (cleaning), multiplied (several countries, brands
    or deals) or merged (the fact). Every file has all stages, with zeros where
    nothing is left. The rows of a stage are summed per file before anything is joined.
    """
    feeds = silver.feeds.by_feed()
    delivered = reduce(DataFrame.unionByName, [
        _per_file(silver.event_rows(feeds[f.name]).withColumn("source", F.lit(f.name))) for f in (ROUTY, MANUAL)])
    # A fact row is priced once under each deal row of its source, or once if it has no deal.
    deals = silver.deal_lookup.groupBy("marketing_source_id").agg(F.count(F.lit(1)).alias("deals"))
    times = F.when(F.col("marketing_source_id").isNull(), 0).otherwise(F.coalesce("deals", F.lit(1)))

    def stage(name: str, factor: Column) -> Column:
        return F.struct(F.lit(name).alias("stage"), (F.col("rows") * factor).alias("rows"),
                        (F.col("raw") * factor).alias("raw"))

    events = tracked_rows(silver.fact_events).groupBy("source", "filename", "marketing_source_id").agg(
        F.sum(fact_rows()).alias("rows"), F.coalesce(sum_over_rows("raw_earnings"), F.lit(0)).alias("raw"))
    fact = (events.join(deals, "marketing_source_id", "left")
            .select("source", "filename", F.inline(F.array(stage("fact", F.lit(1).cast("long")), stage("priced", times)))))
    parts = [(delivered, "delivered"), (_per_file(silver.tracked_traffic), "cleaned"),
             (_enriched_per_file(silver), "enriched")]
    none = F.lit(0).cast("long")
    spine = delivered.select("source", "filename", F.explode(F.array(*map(F.lit, STAGES))).alias("stage"),
                             none.alias("rows"), none.alias("raw"))
    found = [df.select("source", "filename", F.lit(name).alias("stage"), "rows", "raw") for df, name in parts]
    return (reduce(DataFrame.unionByName, [*found, fact], spine)
            .groupBy(F.col("source").alias("feed"), "filename", "stage")
            .agg(F.sum("rows").alias("rows"), as_double(F.sum("raw")).alias("raw_earnings")))


def _line_id(feed: Feed) -> Column:
    """Digest of a line's values: equal for equal lines only, missing values included."""
    # Adding zero makes a negative zero equal to zero.
    values = [(F.col(c) + F.lit(0.0) if c in feed.measures else F.col(c)).alias(c) for c in feed.columns]
    return F.unhex(F.md5(F.to_json(F.struct(*values))))


def renamed_redeliveries(feeds: FeedTables, least_share: float = 0.5) -> DataFrame:
    """Pairs of files of one feed that share at least ``least_share`` of the smaller one's lines.

    Such a pair is most likely one file delivered under two names, whose lines count
    twice. Not every shared line is followed to a partner. If a file of n lines shares
    s of them, then any n - s + 1 of its lines hold a shared one; so only that many of
    each file's rarest lines look for larger files, and the pairs found are then
    counted in full.
    """
    frames = feeds.by_feed()
    durable_dir(feeds.traffic.sparkSession)
    lines = reduce(DataFrame.unionByName, [
        current_rows(frames[f.name]).select(
            F.lit(f.name).alias("feed"), "filename", "landed_at", _line_id(f).alias("line"),
            F.coalesce(money(f.amount), F.lit(0)).alias("amount")).distinct() for f in EVENT_FEEDS]).checkpoint()
    files = lines.groupBy("feed", "filename", "landed_at").agg(F.count(F.lit(1)).alias("lines"))
    # Lines by how many files hold them, in powers of two; a file takes whole classes, rarest first.
    holders = lines.groupBy("feed", "line").agg(F.floor(F.log2(F.count(F.lit(1)))).alias("rarity"))
    ranked = lines.select("feed", "filename", "line").join(holders, ["feed", "line"])
    classes = ranked.groupBy("feed", "filename", "rarity").agg(F.count(F.lit(1)).alias("n"))
    rarer = Window.partitionBy("feed", "filename").orderBy("rarity").rowsBetween(Window.unboundedPreceding, -1)
    needed = F.col("lines") - F.greatest(F.ceil(F.col("lines") * F.lit(least_share)), F.lit(1)) + 1
    probing = (classes.withColumn("before", F.coalesce(F.sum("n").over(rarer), F.lit(0)))
               .join(files, ["feed", "filename"]).where(F.col("before") < needed)
               .select("feed", "filename", "rarity", F.struct("lines", "filename").alias("size")))
    # A line that a single file holds finds no partner.
    probes = ranked.join(probing, ["feed", "filename", "rarity"]).where("rarity > 0").select(
        "feed", "line", F.col("filename").alias("small"), "size")
    sized = lines.join(files.select("feed", "filename", "lines"), ["feed", "filename"])
    pairs = (probes.join(sized, ["feed", "line"]).where(F.struct("lines", "filename") > F.col("size"))
             .select("feed", "small", F.col("filename").alias("large")).distinct())
    shared = (pairs.join(lines.select("feed", F.col("filename").alias("small"), "line", "amount"), ["feed", "small"])
              .join(lines.select("feed", F.col("filename").alias("large"), "line"), ["feed", "large", "line"])
              .groupBy("feed", "small", "large").agg(F.count(F.lit(1)).alias("shared_lines"), F.sum("amount").alias("shared")))

    def side(name: str) -> DataFrame:
        return files.select("feed", F.col("filename").alias(name),
                            F.struct("landed_at", "filename", "lines").alias(f"{name}_file"))

    both = shared.join(side("small"), ["feed", "small"]).join(side("large"), ["feed", "large"]).where(
        F.col("shared_lines") >= F.col("small_file.lines") * F.lit(least_share))
    later, earlier = F.greatest("small_file", "large_file"), F.least("small_file", "large_file")
    return both.select("feed", later["filename"].alias("filename"), earlier["filename"].alias("earlier_filename"),
                       later["lines"].alias("lines"), "shared_lines", as_double(F.col("shared")).alias("shared_amount"))


# ---------------------------------------------------------------------------
# The same results the plain way, as SQL over the feed tables.

TRACE_FILE_EARNINGS_SQL = f"""WITH {REPORT_SQL},
found AS (
  SELECT 'routy' AS source, filename, 'delivered' AS stage, rawEarnings AS raw FROM {sql_current('traffic_rows')}
  UNION ALL SELECT 'manual', filename, 'delivered', raw_earnings FROM {sql_current('manual_rows')}
  UNION ALL SELECT source, filename, 'cleaned', raw_earnings FROM clean_traffic
  UNION ALL SELECT source, filename, 'cleaned', raw_earnings FROM clean_manual
  UNION ALL SELECT source, filename, 'enriched', raw_earnings FROM enriched
  UNION ALL SELECT source, filename, 'fact', raw_earnings FROM fact
  UNION ALL SELECT f.source, f.filename, 'priced', f.raw_earnings FROM ec JOIN fact f USING (traffic_event_id))
SELECT d.source AS feed, d.filename, s.stage, count(f.source) AS rows,
       CAST(coalesce(sum(CAST(f.raw AS DECIMAL(18,4))), 0) AS DOUBLE) AS raw_earnings
FROM (SELECT DISTINCT source, filename FROM found WHERE stage = 'delivered') d
CROSS JOIN (SELECT unnest({list(STAGES)}) AS stage) s
LEFT JOIN found f ON f.source = d.source AND f.filename = d.filename AND f.stage = s.stage
GROUP BY 1, 2, 3"""


def _sql_renamed(feed: str, table: str, amount: str) -> str:
    lines = f"""SELECT DISTINCT filename, landed_at, coalesce({amount}, 0) AS amount,
                row(*COLUMNS(* EXCLUDE (filename, landed_at))) AS line
                FROM {sql_current(table)}"""
    return f"""SELECT '{feed}' AS feed, a.filename, b.filename AS earlier_filename, any_value(a.n) AS lines,
       count(*) AS shared_lines, CAST(sum(CAST(a.amount AS DECIMAL(18,4))) AS DOUBLE) AS shared_amount
FROM (SELECT *, count(*) OVER (PARTITION BY filename) AS n FROM ({lines})) a
JOIN (SELECT *, count(*) OVER (PARTITION BY filename) AS n FROM ({lines})) b
  ON a.line = b.line AND (a.landed_at, a.filename) > (b.landed_at, b.filename)
GROUP BY a.filename, b.filename HAVING count(*) >= 0.5 * least(any_value(a.n), any_value(b.n))"""


RENAMED_REDELIVERIES_SQL = " UNION ALL ".join(_sql_renamed(*of) for of in [
    ("routy", "traffic_rows", "rawEarnings"), ("manual", "manual_rows", "raw_earnings"),
    ("scrapers", "scraper_rows", "total_earnings"), ("voluum", "click_rows", "clicks")])
