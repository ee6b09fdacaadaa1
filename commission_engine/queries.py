"""Named queries: each takes a session and a warehouse folder of feed tables.

The folder holds one Parquet table per feed (``traffic_rows``,
``manual_rows``, ``scraper_rows``, ``click_rows``, ``deal_terms``,
``brand_map``, ``operator_map``) and the landing queue (``landing_files``).
Every function returns a lazy DataFrame; nothing runs until it is written or
collected.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from commission_engine.plans import (analytics, attribution, cleaned, file_audit, graphs, lookup_history,
                                     monitoring, month_close, quality, quarantine, reports, restatement)
from commission_engine.session import durable_dir
from commission_engine.plans.star import Silver
from commission_engine.sources.tables import load_feeds


def silver_of(spark: SparkSession, root: str) -> Silver:
    return Silver(load_feeds(spark, root))


def landing_of(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "landing_files.parquet"))


def raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The seven feed tables as delivered (original column names)."""
    names = ["traffic_rows", "manual_rows", "scraper_rows", "click_rows", "deal_terms",
             "brand_map", "operator_map"]
    return {n: spark.read.parquet(os.path.join(root, f"{n}.parquet")) for n in names}


# ------------------------------------------------------------- landing files


# ------------------------------------------------------------- cleaned tables

def parse_event_dates(spark, root):
    return cleaned.parse_event_dates(load_feeds(spark, root))


def clean_traffic(spark, root):
    return silver_of(spark, root).traffic


def clean_manual(spark, root):
    return silver_of(spark, root).manual


def clean_scraped(spark, root):
    return silver_of(spark, root).scraped


def clean_clicks(spark, root):
    return silver_of(spark, root).clicks


def clean_deals(spark, root):
    return silver_of(spark, root).deals


def clean_operator_mapping(spark, root):
    return silver_of(spark, root).operator_mapping


def clean_brand_mapping(spark, root):
    return silver_of(spark, root).brand_mapping


def deal_comment_terms(spark, root):
    return cleaned.deal_comment_terms(load_feeds(spark, root).deals)


def row_fingerprints(spark, root):
    return cleaned.row_fingerprints(load_feeds(spark, root).traffic)


def current_deliveries(spark, root):
    return monitoring.current_deliveries(load_feeds(spark, root))


# ------------------------------------------------------------- star schema

def enrich_traffic(spark, root):
    return silver_of(spark, root).enriched


def dim_country(spark, root):
    return silver_of(spark, root).countries


def dim_marketing_source(spark, root):
    return silver_of(spark, root).sources


def dim_operator(spark, root):
    return silver_of(spark, root).operators


def fact_traffic(spark, root):
    return silver_of(spark, root).numbered_fact()


def event_commission(spark, root):
    return reports.event_commission(silver_of(spark, root))


# ------------------------------------------------------------- reports

def tracked_source_daily(spark, root):
    return reports.tracked_source_daily(silver_of(spark, root))


def tracked_source_daily_by_country(spark, root):
    return reports.tracked_source_daily_by_country(silver_of(spark, root))


def tracked_operator_monthly(spark, root):
    return reports.tracked_operator_monthly(silver_of(spark, root))


def scraped_source_daily(spark, root):
    return reports.scraped_source_daily(silver_of(spark, root))


def scraped_operator_monthly(spark, root):
    return reports.scraped_operator_monthly(silver_of(spark, root))


def combined_source_daily(spark, root):
    return reports.combined_source_daily(silver_of(spark, root))


def combined_operator_monthly(spark, root):
    return reports.combined_operator_monthly(silver_of(spark, root))


def scraped_source_daily_true_delta(spark, root):
    return reports.scraped_source_daily_true_delta(silver_of(spark, root))


def tracked_operator_monthly_by_year(spark, root):
    return reports.tracked_operator_monthly_by_year(silver_of(spark, root))


def combined_source_daily_corrected(spark, root):
    return reports.combined_source_daily_corrected(silver_of(spark, root))


def combined_operator_monthly_corrected(spark, root):
    return reports.combined_operator_monthly_corrected(silver_of(spark, root))


# ------------------------------------------------------------- quality

def cleaned_not_null_check(spark, root):
    return quality.cleaned_not_null_check(silver_of(spark, root))


def duplicate_key_check(spark, root):
    return quality.duplicate_key_check(silver_of(spark, root))


def accepted_values_check(spark, root):
    return quality.accepted_values_check(silver_of(spark, root))


def quality_report(spark, root):
    return quality.quality_report(silver_of(spark, root))


# ------------------------------------------------------------- monitoring

def null_counts_by_feed(spark, root):
    return monitoring.null_counts_by_feed(spark, raw_tables(spark, root))


def duplicate_lines_report(spark, root):
    return monitoring.duplicate_lines_report(load_feeds(spark, root))


def deal_coverage_gaps(spark, root):
    return monitoring.deal_coverage_gaps(silver_of(spark, root))


def brand_mapping_conflicts(spark, root):
    return monitoring.brand_mapping_conflicts(silver_of(spark, root))


def operator_variant_conflicts(spark, root):
    return monitoring.operator_variant_conflicts(silver_of(spark, root))


def country_code_mismatch(spark, root):
    return monitoring.country_code_mismatch(load_feeds(spark, root))


def feed_daily_volume(spark, root):
    return monitoring.feed_daily_volume(silver_of(spark, root))


def delivery_lateness(spark, root):
    return monitoring.delivery_lateness(load_feeds(spark, root))


def late_event_rows(spark, root):
    return monitoring.late_event_rows(silver_of(spark, root))


def scraped_vs_tracked_reconciliation(spark, root):
    return monitoring.scraped_vs_tracked_reconciliation(silver_of(spark, root))


def unmapped_operators(spark, root):
    return monitoring.unmapped_operators(silver_of(spark, root))


def click_match_coverage(spark, root):
    return monitoring.click_match_coverage(silver_of(spark, root))


def source_first_seen(spark, root):
    return monitoring.source_first_seen(load_feeds(spark, root))


def brand_daily_clicks(spark, root):
    return monitoring.brand_daily_clicks(silver_of(spark, root))


def brand_hourly_clicks(spark, root):
    """Clicks per tracking brand and clock hour from the current click deliveries."""
    return monitoring.brand_hourly_clicks(silver_of(spark, root))


def source_conversion_monthly(spark, root):
    return monitoring.source_conversion_monthly(silver_of(spark, root))


def approx_distinct_operators_monthly(spark, root):
    return monitoring.approx_distinct_operators_monthly(silver_of(spark, root))


def approx_operator_heavy_hitters(spark, root):
    return monitoring.approx_operator_heavy_hitters(silver_of(spark, root))


# ------------------------------------------------------------- analytics

def _daily(spark, root):
    s = silver_of(spark, root)
    return s, reports.tracked_source_daily(s)


def top_sources_monthly(spark, root):
    return analytics.top_sources_monthly(_daily(spark, root)[1])


def rolling_7day_commission(spark, root):
    return analytics.rolling_7day_commission(_daily(spark, root)[1])


def cumulative_source_commission(spark, root):
    return analytics.cumulative_source_commission(_daily(spark, root)[1])


def month_over_month_operator(spark, root):
    return analytics.month_over_month_operator(
        reports.tracked_operator_monthly_by_year(silver_of(spark, root)))


def commission_outlier_days(spark, root):
    return analytics.commission_outlier_days(_daily(spark, root)[1])


def weekday_commission_profile(spark, root):
    s, daily = _daily(spark, root)
    return analytics.weekday_commission_profile(daily, s)


def commission_quantiles_by_source(spark, root):
    return analytics.commission_quantiles_by_source(_daily(spark, root)[1])


def daily_commission_forecast(spark, root):
    return analytics.daily_commission_forecast(_daily(spark, root)[1], load_feeds(spark, root).traffic)


def source_operator_daily_commission(spark, root):
    return analytics.source_operator_daily_commission(silver_of(spark, root))


def operator_country_monthly(spark, root):
    return analytics.operator_country_monthly(silver_of(spark, root))


def scraped_missing_previous_days(spark, root):
    return analytics.scraped_missing_previous_days(silver_of(spark, root))


# ------------------------------------------------------------- restatement

def restate_delivery(spark, root):
    return restatement.restate_delivery(load_feeds(spark, root))


def reprice_history(spark, root):
    return restatement.reprice_history(load_feeds(spark, root))


def month_close_adjustments(spark, root):
    return month_close.month_close_adjustments(load_feeds(spark, root))


def deal_terms_history(spark, root):
    return lookup_history.deal_terms_history(load_feeds(spark, root))


def deal_period_commission(spark, root):
    return lookup_history.deal_period_commission(silver_of(spark, root))


def trace_file_earnings(spark, root):
    return file_audit.trace_file_earnings(silver_of(spark, root))


def renamed_redeliveries(spark, root):
    return file_audit.renamed_redeliveries(load_feeds(spark, root))


def load_lookup_deliveries(spark, root, warehouse=None):
    """Store the current deals and mappings; return what each delivery changed."""
    return lookup_history.load_lookup_deliveries(load_feeds(spark, root), warehouse or _warehouse(spark, "lookups"))


def quarantine_failed_rows(spark, root, warehouse=None):
    """Fill the review tables with rows that lack a required value; count them by reason."""
    return quarantine.quarantine_failed_rows(load_feeds(spark, root), warehouse or _warehouse(spark, "review"))


def source_registry_updates(spark, root):
    return monitoring.source_registry_updates(load_feeds(spark, root))


def restatement_report_impact(spark, root):
    return restatement.restatement_report_impact(load_feeds(spark, root))


# ------------------------------------------------------------- alias graphs

def operator_alias_groups(spark, root):
    return graphs.operator_alias_groups(silver_of(spark, root))


def brand_source_components(spark, root):
    return graphs.brand_source_components(silver_of(spark, root))


# ------------------------------------------------------------- attribution

def attribute_clicks(spark, root):
    return attribution.attribute_clicks(silver_of(spark, root))


def suggest_operator_mappings(spark, root):
    return attribution.suggest_operator_mappings(silver_of(spark, root))


# ------------------------------------------------------------- daily runs

def _warehouse(spark, name):
    return os.path.join(durable_dir(spark), f"{name}-{uuid.uuid4().hex}")
