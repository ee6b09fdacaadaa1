"""Data-quality rules over the cleaned and dimension tables.

Three rule families run after each refresh, before reports are published:

* not null: declared columns of the cleaned tables must hold no NULL;
* unique: dimension keys and deal sources must not repeat (NULL ignored);
* accepted values: lineage and flag columns must hold listed values (NULL
  passes).

A single pass over a table counts every rule that looks at one row at a time,
and only counts leave the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commission_engine.plans.star import STAR_SQL, Silver

# Columns each cleaned table declares not null.
NOT_NULL_RULES = {
    "clean_traffic": ["event_time", "marketing_source", "operator", "country_code",
                      "raw_earnings", "visits", "signups", "source", "filename",
                      "ingestion_timestamp", "source_id"],
    "clean_manual": ["event_time", "marketing_source", "operator", "raw_earnings", "visits",
                     "signups", "source", "filename", "ingestion_timestamp", "source_id"],
    "clean_clicks": ["event_time", "voluum_brand", "clicks", "source", "filename",
                     "ingestion_timestamp", "source_id"],
    "clean_deals": ["marketing_source", "deal_type", "commision_formula", "has_plus_clicks",
                    "filename", "ingestion_timestamp"],
    "clean_operator_mapping": ["variants", "operator", "country_code", "filename",
                               "ingestion_timestamp"],
    "clean_brand_mapping": ["voluum_brand", "marketing_source", "filename", "ingestion_timestamp"],
}

# Columns that should identify rows of their table.
UNIQUE_RULES = [("dim_country", "country_code"), ("dim_marketing_source", "marketing_source_id"),
                ("dim_operator", "operator_id"), ("clean_deals", "marketing_source")]

# Accepted values per (table, column).
ACCEPTED_VALUES_RULES = [("clean_traffic", "source", ["routy"]),
                         ("clean_manual", "source", ["manual"]),
                         ("clean_clicks", "source", ["voluum"]),
                         ("clean_deals", "has_plus_clicks", [True, False])]


def _tables(silver: Silver) -> dict[str, DataFrame]:
    return {"clean_traffic": silver.traffic, "clean_manual": silver.manual,
            "clean_clicks": silver.clicks, "clean_deals": silver.deals,
            "clean_operator_mapping": silver.operator_mapping,
            "clean_brand_mapping": silver.brand_mapping, "dim_country": silver.countries,
            "dim_marketing_source": silver.sources, "dim_operator": silver.operators}


def _not_null_rules() -> list[tuple]:
    return [(t, c, "not_null", F.col(c).isNull()) for t, cols in NOT_NULL_RULES.items() for c in cols]


def _accepted_values_rules() -> list[tuple]:
    return [(t, c, "accepted_values", F.col(c).isNotNull() & ~F.col(c).isin(values))
            for t, c, values in ACCEPTED_VALUES_RULES]


def _count_failures(silver: Silver, rules: list[tuple]) -> DataFrame:
    """``(table_name, column_name, rule, failures)``; one pass over a table counts all of its rules.

    A rule is (table, column, name, condition that holds for a failing row).
    """
    tables, by_table = _tables(silver), {}
    for table, column, rule, fails in rules:
        by_table.setdefault(table, []).append(F.struct(
            F.lit(column).alias("column_name"), F.lit(rule).alias("rule"), F.count_if(fails).alias("failures")))
    return _union([tables[t].agg(F.array(*counts).alias("counts")).select(F.lit(t).alias("table_name"), F.inline("counts"))
                   for t, counts in by_table.items()])


def cleaned_not_null_check(silver: Silver) -> DataFrame:
    return _count_failures(silver, _not_null_rules()).select(
        "table_name", "column_name", F.col("failures").alias("nulls"))


def duplicate_key_check(silver: Silver) -> DataFrame:
    tables = _tables(silver)
    parts = [tables[t].where(F.col(c).isNotNull()).groupBy(c).count()
             .where(F.col("count") > 1)
             .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).cast("string").alias("value"),
                     F.col("count").alias("occurrences"))
             for t, c in UNIQUE_RULES]
    return _union(parts)


def accepted_values_check(silver: Silver) -> DataFrame:
    return _count_failures(silver, _accepted_values_rules()).drop("rule")


def quality_report(silver: Silver) -> DataFrame:
    """All rule results in one table: (table, column, rule, failures, passed)."""
    counted = _count_failures(silver, _not_null_rules() + _accepted_values_rules())
    rules = silver.feeds.traffic.sparkSession.createDataFrame(
        UNIQUE_RULES, "table_name string, column_name string")
    repeated = duplicate_key_check(silver).groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("failures"))
    unique = rules.join(repeated, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", F.lit("unique").alias("rule"),
        F.coalesce("failures", F.lit(0)).cast("long").alias("failures"))
    return counted.unionByName(unique).withColumn("passed", F.col("failures") == 0)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# SQL statements of the rule checks, used to check the DataFrame plans on DuckDB.

_NOT_NULL_PARTS = [
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls FROM {t}"
    for t, cols in NOT_NULL_RULES.items() for c in cols]
_UNIQUE_PARTS = [
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
    f"count(*) AS occurrences FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in UNIQUE_RULES]
_ACCEPTED_PARTS = [
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN "
    f"({', '.join(repr(v).lower() if isinstance(v, bool) else repr(v) for v in vals)})) AS BIGINT) "
    f"AS failures FROM {t}"
    for t, c, vals in ACCEPTED_VALUES_RULES]

CLEANED_NOT_NULL_CHECK_SQL = f"WITH {STAR_SQL} " + " UNION ALL ".join(_NOT_NULL_PARTS)
DUPLICATE_KEY_CHECK_SQL = f"WITH {STAR_SQL} " + " UNION ALL ".join(_UNIQUE_PARTS)
ACCEPTED_VALUES_CHECK_SQL = f"WITH {STAR_SQL} " + " UNION ALL ".join(_ACCEPTED_PARTS)
_UNIQUE_RULE_ROWS = " UNION ALL ".join(f"SELECT '{t}' AS table_name, '{c}' AS column_name"
                                        for t, c in UNIQUE_RULES)
QUALITY_REPORT_SQL = f"""WITH {STAR_SQL},
nn AS ({" UNION ALL ".join(_NOT_NULL_PARTS)}),
dup AS ({" UNION ALL ".join(_UNIQUE_PARTS)}),
acc AS ({" UNION ALL ".join(_ACCEPTED_PARTS)}),
rules AS ({_UNIQUE_RULE_ROWS}),
allr AS (
  SELECT table_name, column_name, 'not_null' AS rule, nulls AS failures FROM nn
  UNION ALL
  SELECT r.table_name, r.column_name, 'unique' AS rule,
         CAST((SELECT count(*) FROM dup d WHERE d.table_name = r.table_name
               AND d.column_name = r.column_name) AS BIGINT) AS failures
  FROM rules r
  UNION ALL
  SELECT table_name, column_name, 'accepted_values' AS rule, failures FROM acc)
SELECT table_name, column_name, rule, failures, failures = 0 AS passed FROM allr"""
