"""Advertising spend: Google, Bing, Facebook and hand-entered offline spend per day.

Spend is kept in the platform's exact unit (micros or decimal currency) until
the final projection, and maturity masks hide days too recent to compare
with N-day revenue.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideway.config import DEFAULT
from tideway.functions.classify import ad_channel
from tideway.functions.text import lookup
from tideway.sources.tables import read_source

SPEND_COLUMNS = ("spend_date", "channel", "source", "brand", "campaign", "spend", "impressions", "clicks")
MASKED = tuple(f"spend_day{n}" for n in DEFAULT.spend_horizons_days)
AD_SPEND_COLUMNS = ("spend_date", "channel", "source", "brand", "campaign", "campaign_name", "spend", *MASKED,
                    "impressions", "clicks")

# Platform codes of the daily platform report and how their spend is labelled.
PLATFORMS = {"bing": ("Paid Search", "Bing"), "facebook": ("Paid Social", "Facebook")}


def campaign_history(google: DataFrame) -> DataFrame:
    """Which account, campaign and budget name each Google campaign had on which days, and its spend under them.

    A version is a run of report days with equal names; days without a report
    don't end it, and a name that returns starts a new one. Versions of a
    campaign neither overlap nor leave gaps, so spend joined by day counts once.
    """
    names = {"customer_id": "customer_id", "account_name": "customer_descriptive_name", "campaign_name": "campaign_name",
             "budget_name": "campaign_budget_name"}
    days = google.select(
        "campaign_id", "segments_date", "metrics_cost_micros", "metrics_impressions", "metrics_clicks",
        *[F.col(c).alias(name) for name, c in names.items()],
    ).distinct()
    by_day = Window.partitionBy("campaign_id").orderBy("segments_date")  # at most a row for each day
    now = F.struct(*names)
    changed = ~now.eqNullSafe(F.lag(now).over(by_day))
    runs = days.withColumn("changed", changed.cast("bigint")).withColumn("version", F.sum("changed").over(by_day))
    versions = runs.groupBy("campaign_id", "version", *names).agg(
        F.min("segments_date").alias("valid_from"),
        F.count_distinct("segments_date").alias("report_days"),
        (F.sum("metrics_cost_micros") / 1_000_000).alias("spend"),
    )
    following = F.lead("valid_from").over(Window.partitionBy("campaign_id").orderBy("version"))
    return versions.select("campaign_id", "version", *names, "valid_from", F.date_sub(following, 1).alias("valid_to"), "report_days", "spend")


def campaign_directory(google: DataFrame) -> DataFrame:
    """Each Google campaign's brand (account name) and budget name, as distinct pairs.

    An account renamed during the period has two brand values and a campaign
    with two budget names appears twice; downstream spend inherits both.
    """
    accounts = google.select("customer_id", "customer_descriptive_name").distinct()
    budgets = google.select("customer_id", "campaign_id", "campaign_budget_name").distinct()
    return accounts.join(budgets, "customer_id").select(
        "customer_id", F.col("customer_descriptive_name").alias("brand"), "campaign_id",
        F.col("campaign_budget_name").alias("campaign_name"),
    )


def google_spend(google: DataFrame, directory: DataFrame) -> DataFrame:
    """Daily Google spend per channel, brand, campaign id and budget name; positive groups only."""
    d = directory.select("campaign_id", "brand", "campaign_name")
    rows = google.select("segments_date", "campaign_id", "campaign_advertising_channel_type", "metrics_cost_micros",
                         "metrics_impressions", "metrics_clicks").join(d, "campaign_id")
    out = rows.groupBy(
        F.col("segments_date").alias("spend_date"),
        ad_channel(F.col("campaign_advertising_channel_type")).alias("channel"),
        F.lit("Google").alias("source"),
        "brand",
        F.col("campaign_id").cast("string").alias("campaign"),
        "campaign_name",
    ).agg(
        (F.sum("metrics_cost_micros") / 1_000_000).alias("spend"),
        F.sum("metrics_impressions").alias("impressions"),
        F.sum("metrics_clicks").alias("clicks"),
    )
    return out.where(F.col("spend") > 0)


def platform_spend(report: DataFrame) -> DataFrame:
    """Daily Bing and Facebook spend per brand and campaign name; positive rows only, summed."""
    channels = {k: ch for k, (ch, _) in PLATFORMS.items()}
    sources = {k: src for k, (_, src) in PLATFORMS.items()}
    rows = report.where(F.col("platform").isin(*PLATFORMS) & (F.col("spend") > 0))
    return rows.groupBy(
        F.col("report_date").alias("spend_date"),
        lookup(F.col("platform"), channels).alias("channel"),
        lookup(F.col("platform"), sources).alias("source"),
        F.col("account_name").alias("brand"),
        F.col("campaign_name").alias("campaign"),
    ).agg(F.sum("spend").alias("spend"), F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))


def offline_spend(report: DataFrame) -> DataFrame:
    """Hand-entered positive spend, one row per input row, labelled Offline."""
    return report.where((F.col("platform") == "offline") & (F.col("spend") > 0)).select(
        F.col("report_date").alias("spend_date"),
        F.lit("Offline").alias("channel"),
        F.lit("Offline").alias("source"),
        F.col("account_name").alias("brand"),
        F.lit(None).cast("string").alias("campaign"),
        F.col("spend").cast("decimal(28,2)").alias("spend"),
        F.lit(None).cast("bigint").alias("impressions"),
        F.lit(None).cast("bigint").alias("clicks"),
    )


def read_offline_sheet(spark, path: str) -> DataFrame:
    """Read a hand-entered spend sheet (CSV: spend_date, brand, spend) with a declared schema.

    Rows whose date or amount does not parse are rejected; the result has the
    platform report's shape, so `offline_spend` applies unchanged.
    """
    raw = spark.read.option("header", True).schema("spend_date string, brand string, spend string").csv(path)
    parsed = raw.select(
        F.lit("offline").alias("platform"),
        F.try_to_timestamp(F.trim("spend_date"), F.lit("yyyy-MM-dd")).cast("date").alias("report_date"),
        F.col("brand").alias("account_name"),
        F.lit(None).cast("string").alias("campaign_name"),
        F.trim("spend").try_cast("decimal(18,2)").alias("spend"),
        F.lit(None).cast("bigint").alias("impressions"),
        F.lit(None).cast("bigint").alias("clicks"),
    )
    return parsed.where(F.col("report_date").isNotNull() & F.col("spend").isNotNull())


def mask_spend(df: DataFrame, as_of: dt.date, horizons=DEFAULT.spend_horizons_days, value: str = "spend") -> DataFrame:
    """Add `spend_dayN`: the spend, or NULL while `spend_date >= as_of - N days`."""
    return df.withColumns({
        f"spend_day{n}": F.when(F.col("spend_date") < F.lit(as_of - dt.timedelta(days=n)), F.col(value))
        for n in horizons
    })


def _as_is(name: str, df: DataFrame) -> DataFrame:
    return df


def all_spend(google: DataFrame, platforms: DataFrame, materialize: Callable[[str, DataFrame], DataFrame] = _as_is) -> DataFrame:
    """Bing and Facebook, Google, then offline spend stacked, unmasked, spend as double.

    `materialize` may write the first two as the tables `platform_spend` and
    `google_campaign_spend`; the stack then reads the written copies.
    """
    directory = campaign_directory(google)
    plat = materialize("platform_spend", platform_spend(platforms)).withColumn("campaign_name", F.col("campaign"))
    goog = materialize("google_campaign_spend", google_spend(google, directory))
    off = offline_spend(platforms).withColumn("campaign_name", F.col("campaign"))
    cols = ["spend_date", "channel", "source", "brand", "campaign", "campaign_name",
            F.col("spend").cast("double").alias("spend"), "impressions", "clicks"]
    return plat.select(*cols).unionByName(goog.select(*cols)).unionByName(off.select(*cols))


def ad_spend(google: DataFrame, platforms: DataFrame, as_of: dt.date = DEFAULT.as_of_date,
             materialize: Callable[[str, DataFrame], DataFrame] = _as_is) -> DataFrame:
    """All advertising spend per date, channel, source, brand and campaign, with masked copies."""
    return mask_spend(all_spend(google, platforms, materialize), as_of).select(*AD_SPEND_COLUMNS)


def adgroup_spend(google: DataFrame, ad_groups: DataFrame, as_of: dt.date = DEFAULT.as_of_date) -> DataFrame:
    """Daily Google spend per ad group, falling back to campaign spend for campaigns without ad groups.

    Campaign days and ad-group days are each summed over positive costs; a
    campaign day left-joins its ad-group days on (date, campaign). The brand
    is every name its account carried during the period.
    """
    campaign_days = google.where(F.col("metrics_cost_micros") > 0).groupBy(
        "segments_date", "campaign_id", "campaign_name", "campaign_advertising_channel_type"
    ).agg(F.sum("metrics_cost_micros").alias("_c_micros"))
    group_days = ad_groups.where(F.col("metrics_cost_micros") > 0).groupBy(
        "segments_date", "campaign_id", "ad_group_campaign", "ad_group_id", "ad_group_name", "ad_group_type"
    ).agg(F.sum("metrics_cost_micros").alias("_g_micros"))
    names = google.select("campaign_id", "customer_id").distinct().join(
        google.select("customer_id", "customer_descriptive_name").distinct(), "customer_id"
    ).select("campaign_id", F.col("customer_descriptive_name").alias("brand")).distinct()
    rows = campaign_days.join(group_days, ["segments_date", "campaign_id"], "left").join(names, "campaign_id")
    spend = F.coalesce(F.col("_g_micros"), F.col("_c_micros")) / 1_000_000
    out = rows.select(
        "brand",
        F.col("segments_date").alias("spend_date"),
        ad_channel(F.col("campaign_advertising_channel_type")).alias("channel"),
        F.lit("Google").alias("source"),
        "campaign_id", "campaign_name", "ad_group_id", "ad_group_name",
        spend.alias("spend"),
    )
    return mask_spend(out, as_of)


def spend_mask_rows(google: DataFrame, platforms: DataFrame, as_of: dt.date = DEFAULT.as_of_date) -> DataFrame:
    """The spend rows with only their maturity-masked copies beside them."""
    return mask_spend(all_spend(google, platforms), as_of).select(
        "spend_date", "source", "brand", "campaign", "spend", *MASKED
    )


# ---- jobs over a landing folder -------------------------------------------------------------


def _google(spark, sf_dir):
    return read_source(spark, sf_dir, "google_campaign_daily")


def _platforms(spark, sf_dir):
    return read_source(spark, sf_dir, "platform_spend_daily")


def campaign_history_job(spark, sf_dir: str) -> DataFrame:
    """Names of every Google campaign by validity period, with its spend then."""
    return campaign_history(_google(spark, sf_dir))


def campaign_directory_job(spark, sf_dir: str) -> DataFrame:
    """Google campaign directory: brand and budget name per campaign."""
    return campaign_directory(_google(spark, sf_dir))


def google_campaign_spend(spark, sf_dir: str) -> DataFrame:
    """Daily Google spend per channel, brand, campaign and budget name."""
    g = _google(spark, sf_dir)
    return google_spend(g, campaign_directory(g))


def platform_spend_job(spark, sf_dir: str) -> DataFrame:
    """Daily Bing and Facebook spend."""
    return platform_spend(_platforms(spark, sf_dir))


def offline_spend_job(spark, sf_dir: str) -> DataFrame:
    """Hand-entered offline spend."""
    return offline_spend(_platforms(spark, sf_dir))


def ad_spend_daily(spark, sf_dir: str, as_of: dt.date = DEFAULT.as_of_date) -> DataFrame:
    """All advertising spend with maturity-masked columns."""
    return ad_spend(_google(spark, sf_dir), _platforms(spark, sf_dir), as_of)


def spend_maturity_mask(spark, sf_dir: str, as_of: dt.date = DEFAULT.as_of_date) -> DataFrame:
    """Spend rows with masked copies for 7 to 90 days."""
    return spend_mask_rows(_google(spark, sf_dir), _platforms(spark, sf_dir), as_of)


def adgroup_daily_spend(spark, sf_dir: str, as_of: dt.date = DEFAULT.as_of_date) -> DataFrame:
    """Daily Google spend per ad group with campaign fallback."""
    return adgroup_spend(_google(spark, sf_dir), read_source(spark, sf_dir, "google_ad_group_daily"), as_of)

