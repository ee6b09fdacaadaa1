"""Alias graphs: operator names and tracking brands grouped by their links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commission_engine.operators.components import connected_components
from commission_engine.plans.star import STAR_SQL, Silver


def operator_alias_groups(silver: Silver) -> DataFrame:
    """Names linked through the operator mapping (variant <-> canonical name)."""
    m = silver.operator_mapping
    nodes = (m.select(F.col("variants").alias("node"))
             .unionByName(m.select(F.col("operator").alias("node")))
             .where(F.col("node").isNotNull()).distinct())
    edges = (m.where(F.col("variants").isNotNull() & F.col("operator").isNotNull())
             .select(F.col("variants").alias("src"), F.col("operator").alias("dst")))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("name"), F.col("component").alias("group_name"), "group_size")


def brand_source_components(silver: Silver) -> DataFrame:
    """Tracking brands and marketing sources linked by the brand mapping."""
    m = silver.brand_mapping
    brand = F.concat(F.lit("brand:"), F.col("voluum_brand"))
    source = F.concat(F.lit("source:"), F.col("marketing_source"))
    nodes = (m.select(brand.alias("node")).unionByName(m.select(source.alias("node")))
             .where(F.col("node").isNotNull()).distinct())
    edges = (m.where(F.col("voluum_brand").isNotNull() & F.col("marketing_source").isNotNull())
             .select(brand.alias("src"), source.alias("dst")))
    comp = connected_components(nodes, edges)
    kind = F.substring_index("node", ":", 1)
    named = comp.select(kind.alias("kind"),
                        F.expr("substring(node, length(substring_index(node, ':', 1)) + 2)")
                        .alias("name"), "component")
    counts = named.groupBy("component").agg(F.count_if(F.col("kind") == "brand").alias("brands"),
                                            F.count_if(F.col("kind") == "source").alias("sources"))
    return named.join(counts, "component").select("kind", "name", "component",
                                                  F.col("brands").cast("long"),
                                                  F.col("sources").cast("long"))


# ---------------------------------------------------------------------------
# SQL statements of the alias graphs (recursive reachability), used to check
# the DataFrame plans on DuckDB.

OPERATOR_ALIAS_GROUPS_SQL = f"""WITH RECURSIVE {STAR_SQL},
nodes AS (SELECT variants AS node FROM clean_operator_mapping WHERE variants IS NOT NULL
          UNION SELECT operator FROM clean_operator_mapping WHERE operator IS NOT NULL),
edges AS (SELECT variants AS src, operator AS dst FROM clean_operator_mapping
          WHERE variants IS NOT NULL AND operator IS NOT NULL
          UNION SELECT operator, variants FROM clean_operator_mapping
          WHERE variants IS NOT NULL AND operator IS NOT NULL),
reach(node, other) AS (SELECT node, node FROM nodes
                       UNION SELECT r.node, e.dst FROM reach r JOIN edges e ON r.other = e.src)
SELECT node AS name, min(other) AS group_name, count(*) AS group_size FROM reach GROUP BY node"""

BRAND_SOURCE_COMPONENTS_SQL = f"""WITH RECURSIVE {STAR_SQL},
nodes AS (SELECT 'brand:' || voluum_brand AS node FROM clean_brand_mapping
          WHERE voluum_brand IS NOT NULL
          UNION SELECT 'source:' || marketing_source FROM clean_brand_mapping
          WHERE marketing_source IS NOT NULL),
edges AS (SELECT 'brand:' || voluum_brand AS src, 'source:' || marketing_source AS dst
          FROM clean_brand_mapping WHERE voluum_brand IS NOT NULL AND marketing_source IS NOT NULL
          UNION SELECT 'source:' || marketing_source, 'brand:' || voluum_brand
          FROM clean_brand_mapping WHERE voluum_brand IS NOT NULL AND marketing_source IS NOT NULL),
reach(node, other) AS (SELECT node, node FROM nodes
                       UNION SELECT r.node, e.dst FROM reach r JOIN edges e ON r.other = e.src),
comp AS (SELECT node, min(other) AS component FROM reach GROUP BY node)
SELECT split_part(node, ':', 1) AS kind, substr(node, strpos(node, ':') + 1) AS name, component,
       count(*) FILTER (WHERE starts_with(node, 'brand:')) OVER (PARTITION BY component) AS brands,
       count(*) FILTER (WHERE starts_with(node, 'source:')) OVER (PARTITION BY component) AS sources
FROM comp"""
