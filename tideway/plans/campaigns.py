"""Funnels against spend: campaign and keyword funnels, spend reports and ratios.

Revenue sums re-enter integer cents (`round(x * 100)`) before summing, so
group totals are exact whatever the summation order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideway.config import DEFAULT, Settings
from tideway.functions.classify import display_source

FUNNEL_COUNTS = (
    ("leads", "first_generate_lead_at"), ("sign_up", "first_sign_up_at"), ("login", "first_login_at"),
    ("quote", "first_quote_at"), ("start_shipping", "first_start_shipping_at"),
    ("begin_checkout", "first_begin_checkout_at"), ("purchase", "first_shipment_at"),
)
REVENUE = (("revenue_day7", "ltv_day7"), ("revenue_day14", "ltv_day14"), ("revenue_day30", "ltv_day30"),
           ("revenue_day60", "ltv_day60"), ("revenue_day90", "ltv_day90"), ("revenue_total", "ltv_full"))

FUNNEL_MEASURES = ("prospects", "users", *(name for name, _ in FUNNEL_COUNTS), *(name for name, _ in REVENUE))
SPEND_MEASURES = ("spend", *(f"spend_day{n}" for n in DEFAULT.spend_horizons_days))

CAMPAIGN_KEYS = ("brand", "attribution_date", "source", "utm_campaign")
TERM_KEYS = ("brand", "attribution_date", "channel", "source", "utm_medium", "utm_source", "utm_campaign", "utm_term")


def exact_money_sum(c: Column) -> Column:
    """Sum of currency values via integer cents; NULL when every value is NULL."""
    return F.sum(F.round(c * 100).cast("bigint")) / 100


def not_flagged(c: Column) -> Column:
    """`IS NOT TRUE`: keeps false and NULL."""
    return ~c.eqNullSafe(True)


def funnel(prospects: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Prospects, users, funnel steps and N-day revenue per key, for non-admin, non-pro rows."""
    rows = prospects.where(
        F.col("attribution_at").isNotNull() & not_flagged(F.col("is_admin")) & not_flagged(F.col("is_pro"))
    ).withColumn("attribution_date", F.to_date("attribution_at"))
    counts = [F.count(F.col(src)).alias(name) for name, src in FUNNEL_COUNTS]
    out = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("prospects"),
        F.count_distinct("user_id").alias("users"),
        *counts,
        *[exact_money_sum(F.col(src)).alias(name) for name, src in REVENUE],
    )
    order = ["prospects", "leads", "users", "sign_up", "login", "quote", "start_shipping", "begin_checkout", "purchase"]
    return out.select(*keys, *order, *[n for n, _ in REVENUE])


def campaign_report(spend: DataFrame, funnel_rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Spend beside funnel per brand, date, source and campaign, keeping one-sided rows.

    A full outer join with plain equality: a NULL in any key never matches,
    and the other side's measures stay NULL (not 0).
    """
    s = spend.where(F.col("spend_date") >= F.lit(settings.tracking_start.date())).select(
        F.lit(True).alias("_s"), F.col("brand").alias("_sb"), "spend_date", F.col("source").alias("_ss"),
        F.col("campaign").alias("_sc"), "campaign_name", *SPEND_MEASURES, "impressions", "clicks",
    )
    f = funnel_rows.select(
        F.col("brand").alias("_fb"), "attribution_date", F.col("source").alias("_fs"), "utm_campaign",
        *FUNNEL_MEASURES,
    )
    cond = (
        (s["_sb"] == f["_fb"]) & (s["spend_date"] == f["attribution_date"]) & (s["_ss"] == f["_fs"])
        & (s["_sc"] == f["utm_campaign"])
    )
    j = s.join(f, cond, "full")
    has_spend = F.col("_s").isNotNull()

    def side(a: str, b: str) -> Column:
        return F.when(has_spend, F.col(a)).otherwise(F.col(b))

    out = j.select(
        side("_sb", "_fb").alias("brand"),
        side("spend_date", "attribution_date").alias("event_date"),
        side("_ss", "_fs").alias("source"),
        F.coalesce("campaign_name", "utm_campaign").alias("campaign"),
        *SPEND_MEASURES, "impressions", "clicks", *FUNNEL_MEASURES,
    )
    return out.withColumn("display_source", display_source(F.col("source"), F.col("campaign")))


def adgroup_report(adgroup_spend: DataFrame, term_rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Google ad-group days matched to keyword funnel rows on brand, day, campaign id and ad group id.

    One ad-group day repeats on each matching funnel row (split by channel,
    medium and raw source), so spend here must not be summed.
    """
    s = adgroup_spend.where(F.col("spend_date") >= F.lit(settings.tracking_start.date())).select(
        F.col("brand").alias("_sb"), "spend_date", F.col("source").alias("_ss"),
        F.col("campaign_id").cast("string").alias("_cid"), F.col("ad_group_id").cast("string").alias("_gid"),
        "campaign_name", "ad_group_name", *SPEND_MEASURES,
    )
    f = term_rows.where(F.col("source") == "Google")
    cond = (
        (s["_sb"] == f["brand"]) & (s["spend_date"] == f["attribution_date"]) & (s["_ss"] == f["source"])
        & (s["_cid"] == f["utm_campaign"]) & (s["_gid"] == f["utm_term"])
    )
    j = s.join(f, cond)
    return j.select(
        F.col("_sb").alias("brand"), F.col("spend_date").alias("event_date"), F.col("_ss").alias("source"),
        F.col("campaign_name").alias("campaign"), F.col("ad_group_name").alias("adgroup"),
        *SPEND_MEASURES, *FUNNEL_MEASURES,
        display_source(F.col("_ss"), F.col("campaign_name"), adgroup_level=True).alias("display_source"),
    )


def display_sources(report: DataFrame) -> DataFrame:
    """Distinct (source, campaign) pairs of a report with their reporting bucket."""
    return report.select("source", "campaign").distinct().withColumn(
        "display_source", display_source(F.col("source"), F.col("campaign"))
    )


def roas(report: DataFrame) -> DataFrame:
    """Matured 30- and 90-day return on ad spend per brand, source, campaign and month."""
    month = F.trunc("event_date", "month").alias("month")
    aggs = []
    for n in (30, 90):
        sp, rv = F.col(f"spend_day{n}"), F.col(f"revenue_day{n}")
        matured = sp.isNotNull() | F.col("spend").isNull()
        aggs += [F.sum(sp).alias(f"spend{n}"), exact_money_sum(F.when(matured, rv)).alias(f"revenue{n}")]
    out = report.groupBy("brand", "source", "campaign", month).agg(
        *aggs, F.count("spend").alias("_spend_rows")
    ).where(F.col("_spend_rows") > 0)
    for n in (30, 90):
        sp = F.col(f"spend{n}")
        out = out.withColumn(f"roas{n}", F.when(sp.isNotNull() & (sp != 0), F.col(f"revenue{n}") / sp))
    return out.select("brand", "source", "campaign", "month", "spend30", "revenue30", "roas30", "spend90",
                      "revenue90", "roas90")


def step_costs(report: DataFrame) -> DataFrame:
    """What a campaign paid in a month for one lead, quote, started shipment, checkout, sign-up and first shipment.

    Spend on days that brought nobody counts in full, and so does what the
    campaign brought on days without spend. A cost is NULL where nobody got
    that far; campaigns without any spend in the month are absent.
    """
    steps = {"leads": "lead", "quote": "quote", "start_shipping": "start", "begin_checkout": "checkout",
             "sign_up": "sign_up", "purchase": "purchase"}
    months = report.groupBy("brand", "source", "campaign", F.trunc("event_date", "month").alias("month")).agg(
        F.sum("spend").alias("spend"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in steps]
    ).where(F.col("spend").isNotNull())
    return months.select("*", *[F.when(F.col(c) != 0, F.col("spend") / F.col(c)).alias(f"cost_per_{step}")
                                for c, step in steps.items()])


def adgroup_months(ad_groups: DataFrame, term_rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly spend of every Google ad group beside everything it brought, each counted once.

    The keyword funnel is summed to ad group and month before it is joined, so
    spend does not repeat, and ad groups whose spend brought nobody keep a row.
    """
    spend = ad_groups.where(
        (F.col("segments_date") >= F.lit(settings.tracking_start.date())) & (F.col("metrics_cost_micros") > 0)
    ).groupBy("campaign_id", "ad_group_id", F.trunc("segments_date", "month").alias("month")).agg(
        F.max_by("ad_group_name", "segments_date").alias("ad_group_name"),
        (F.sum("metrics_cost_micros") / 1_000_000).alias("spend"),
    )
    counts = ("prospects", "leads", "quote", "start_shipping", "begin_checkout", "sign_up", "login", "purchase")
    revenue = ("revenue_day14", "revenue_day60")
    brought = term_rows.where(F.col("source") == "Google").groupBy(
        F.col("utm_campaign").alias("_campaign"), F.col("utm_term").alias("_group"),
        F.trunc("attribution_date", "month").alias("_month"),
    ).agg(*[F.sum(c).alias(c) for c in counts], *[exact_money_sum(F.col(c)).alias(c) for c in revenue])
    same = (
        (F.col("campaign_id").cast("string") == F.col("_campaign")) & (F.col("ad_group_id").cast("string") == F.col("_group"))
        & (F.col("month") == F.col("_month"))
    )
    return spend.join(brought, same, "left").select(
        "campaign_id", "ad_group_id", "month", "ad_group_name", "spend",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts], *revenue,
    )


def _not_admin_pro_users(prospects: DataFrame) -> DataFrame:
    return prospects.where(
        F.col("user_id").isNotNull() & not_flagged(F.col("is_admin")) & not_flagged(F.col("is_pro"))
    )


def channel_cac(spend: DataFrame, prospects: DataFrame) -> DataFrame:
    """Spend per newly attributed user by brand, channel and month."""
    s = spend.groupBy(
        F.col("brand").alias("_sb"), F.col("channel").alias("_sc"), F.trunc("spend_date", "month").alias("_sm")
    ).agg(F.sum("spend").alias("spend"), F.lit(True).alias("_s"))
    u = _not_admin_pro_users(prospects).groupBy(
        F.col("brand").alias("_ub"), F.col("channel").alias("_uc"),
        F.trunc(F.to_date("attribution_at"), "month").alias("_um"),
    ).agg(F.count_distinct("user_id").alias("new_users"))
    j = s.join(u, (s["_sb"] == u["_ub"]) & (s["_sc"] == u["_uc"]) & (s["_sm"] == u["_um"]), "full")
    has_spend = F.col("_s").isNotNull()
    new_users = F.coalesce(F.col("new_users"), F.lit(0)).cast("bigint")
    return j.select(
        F.when(has_spend, F.col("_sb")).otherwise(F.col("_ub")).alias("brand"),
        F.when(has_spend, F.col("_sc")).otherwise(F.col("_uc")).alias("channel"),
        F.when(has_spend, F.col("_sm")).otherwise(F.col("_um")).alias("month"),
        "spend",
        new_users.alias("new_users"),
        F.when((new_users != 0) & F.col("spend").isNotNull(), F.col("spend") / new_users).alias("cac"),
    )


def channel_mix(prospects: DataFrame) -> DataFrame:
    """Share of prospects and users by channel within each brand and month."""
    rows = prospects.where(F.col("attribution_at").isNotNull())
    g = rows.groupBy("brand", F.trunc(F.to_date("attribution_at"), "month").alias("month"), "channel").agg(
        F.count(F.lit(1)).alias("prospects"), F.count_distinct("user_id").alias("users")
    )
    w = Window.partitionBy("brand", "month")
    tot_p = F.sum("prospects").over(w)
    tot_u = F.sum("users").over(w)
    return g.select(
        "brand", "month", "channel", "prospects", "users",
        (F.col("prospects") / tot_p).alias("prospect_share"),
        F.when(tot_u > 0, F.col("users") / tot_u).alias("user_share"),
    )


def brand_kpis(spend: DataFrame, prospects: DataFrame, metrics: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Daily spend, new attributed users, booked revenue and gross profit per brand."""
    s = spend.groupBy("brand", F.col("spend_date").alias("day")).agg(F.sum("spend").alias("spend"))
    u = prospects.where(F.col("user_id").isNotNull()).groupBy(
        "brand", F.to_date("attribution_at").alias("day")
    ).agg(F.count_distinct("user_id").alias("new_users"))
    m = metrics.groupBy("brand", F.col("report_date").alias("day")).agg(
        exact_money_sum(F.col("total_revenue")).alias("total_revenue"),
        exact_money_sum(F.col("gross_profit")).alias("gross_profit"),
    )
    in_range = F.col("brand").isNotNull() & F.col("day").between(F.lit(start), F.lit(end))
    j = s.where(in_range).join(u.where(in_range), ["brand", "day"], "full").join(m.where(in_range), ["brand", "day"], "full")
    out = j.select(
        "brand", "day",
        F.coalesce("spend", F.lit(0.0)).alias("spend"),
        F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users"),
        F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"),
        F.coalesce("gross_profit", F.lit(0.0)).alias("gross_profit"),
    )
    return out.where((F.col("spend") != 0) | (F.col("new_users") != 0) | (F.col("total_revenue") != 0)
                     | (F.col("gross_profit") != 0))


def channel_value(prospects: DataFrame) -> DataFrame:
    """New users and their matured 30- and 90-day value per brand, attribution channel and month.

    Only users whose window has fully elapsed count towards each mean (masked
    values are NULL), so recent months are not understated.
    """
    rows = prospects.where(
        F.col("user_id").isNotNull() & not_flagged(F.col("is_admin")) & not_flagged(F.col("is_pro"))
    )
    month = F.trunc(F.to_date("attribution_at"), "month").alias("month")

    def mean(c: str) -> Column:
        return F.sum(F.round(F.col(c) * 100).cast("bigint")) / F.count(c) / 100

    return rows.groupBy("brand", "channel", month).agg(
        F.count_distinct("user_id").alias("new_users"),
        F.count("ltv_day30").alias("matured30"), mean("ltv_day30").alias("mean_ltv_day30"),
        F.count("ltv_day90").alias("matured90"), mean("ltv_day90").alias("mean_ltv_day90"),
    )


def revenue_outlook(prospects: DataFrame) -> DataFrame:
    """Expected 90-day revenue of each campaign's users, also of those who have not had 90 days yet.

    A user's known revenue, at the longest horizon reached, is topped up by what
    users of the same source brought on average between that horizon and day 90.
    Users are summed per campaign, month and horizon before the averages join.
    """
    horizons = (90, 60, 30, 14, 7)
    users = _not_admin_pro_users(prospects).where(F.col("attribution_at").isNotNull()).withColumn(
        "horizon", F.coalesce(*[F.when(F.col(f"ltv_day{n}").isNotNull(), F.lit(n)) for n in horizons], F.lit(0)))

    def cents(c: str) -> Column:
        return F.round(F.col(c) * 100).cast("bigint")

    known = F.coalesce(*[cents(f"ltv_day{n}") for n in horizons], F.lit(0))
    mature = users.where("horizon = 90")
    after = [F.struct(F.lit(n).alias("n"), F.avg(cents("ltv_day90") - (cents(f"ltv_day{n}") if n else F.lit(0))).alias("more"))
             for n in (*horizons, 0)]
    growth = mature.groupBy(F.col("source").alias("grown_source")).agg(F.array(*after).alias("after")).select(
        "grown_source", F.inline("after"))
    groups = users.groupBy("brand", "source", "utm_campaign", F.trunc(F.to_date("attribution_at"), "month").alias("month"), "horizon").agg(
        F.count(F.lit(1)).alias("users"), F.sum(known).alias("known"))
    same = F.col("source").eqNullSafe(F.col("grown_source")) & (F.col("horizon") == F.col("n"))
    grown = groups.join(growth, same, "left").withColumn("is_mature", F.col("horizon") == 90)
    return grown.groupBy("brand", "source", "utm_campaign", "month").agg(
        F.sum("users").alias("users"), F.sum(F.when(F.col("is_mature"), F.col("users")).otherwise(0)).alias("mature_users"),
        (F.sum(F.when(F.col("is_mature"), F.col("known")).otherwise(0)) / 100).alias("revenue_day90"),
        (F.sum(F.col("known") + F.col("users") * F.coalesce("more", F.lit(0.0))) / 100).alias("expected_revenue_day90"),
    )


def reconcile_revenue(events: DataFrame, ledger: DataFrame, since: dt.date) -> DataFrame:
    """Website purchase revenue beside booked label revenue per brand and day."""
    w = events.where(F.col("feed") == "purchase").groupBy(
        F.col("brand").alias("_wb"), F.to_date("timestamp_utc").alias("_wd")
    ).agg(F.count(F.lit(1)).alias("purchases"), F.sum("revenue").cast("double").alias("web_revenue"))
    led = ledger.where(
        (F.col("transaction_reporting_state") == "enqueued") & (F.col("product_type") == "V5::Label")
        & (F.col("transaction_financial_date") >= F.lit(since))
    ).groupBy(F.col("brand").alias("_lb"), F.col("transaction_financial_date").alias("_ld")).agg(
        (F.sum("price_cents") / 100).alias("ledger_revenue")
    )
    j = w.join(led, (w["_wb"] == led["_lb"]) & (w["_wd"] == led["_ld"]), "full")
    has_web = F.col("_wd").isNotNull()
    web = F.when(has_web, F.col("web_revenue")).otherwise(F.lit(0.0))
    ledger_rev = F.coalesce(F.col("ledger_revenue"), F.lit(0.0))
    return j.select(
        F.when(has_web, F.col("_wb")).otherwise(F.col("_lb")).alias("brand"),
        F.coalesce("_wd", "_ld").alias("day"),
        F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
        web.alias("web_revenue"),
        ledger_rev.alias("ledger_revenue"),
        (web - ledger_rev).alias("difference"),
    )


# ---- jobs over a landing folder -------------------------------------------------------------


def _prospects(spark, sf_dir, variant="default"):
    from tideway.plans.attribution import _stages

    name = "prospect_attribution_term" if variant == "term" else "prospect_attribution"
    return _stages(spark, sf_dir, variant)[name]


def _spend(spark, sf_dir):
    from tideway.plans.spend import ad_spend_daily

    return ad_spend_daily(spark, sf_dir)


def campaign_funnel(spark, sf_dir: str) -> DataFrame:
    """Funnel and N-day revenue per brand, attribution date, source and campaign."""
    return funnel(_prospects(spark, sf_dir), CAMPAIGN_KEYS)


def term_funnel(spark, sf_dir: str) -> DataFrame:
    """Funnel and N-day revenue at keyword grain."""
    return funnel(_prospects(spark, sf_dir, "term"), TERM_KEYS)


def _report(spark, sf_dir: str) -> DataFrame:
    return campaign_report(_spend(spark, sf_dir), campaign_funnel(spark, sf_dir))


def campaign_report_job(spark, sf_dir: str) -> DataFrame:
    """Spend beside funnel per brand, date, source and campaign: the columns that dashboards read."""
    return _report(spark, sf_dir).select(
        "brand", "event_date", "source", "campaign", "spend", "spend_day7", "spend_day30", "spend_day90", "impressions", "clicks",
        "prospects", "users", "purchase", "revenue_day7", "revenue_day30", "revenue_day90", "revenue_total", "display_source",
    )


def campaign_step_costs(spark, sf_dir: str) -> DataFrame:
    """What each campaign pays per month for every funnel step."""
    return step_costs(_report(spark, sf_dir))


def adgroup_report_job(spark, sf_dir: str) -> DataFrame:
    """Google ad-group spend matched to keyword funnel rows: the columns that dashboards read."""
    from tideway.plans.spend import adgroup_daily_spend

    return adgroup_report(adgroup_daily_spend(spark, sf_dir), term_funnel(spark, sf_dir)).select(
        "brand", "event_date", "source", "campaign", "adgroup", "spend", "spend_day7", "spend_day90",
        "prospects", "users", "purchase", "revenue_day7", "revenue_total", "display_source",
    )


def adgroup_efficiency(spark, sf_dir: str) -> DataFrame:
    """Monthly cost and funnel of every Google ad group."""
    from tideway.sources.tables import read_source

    return adgroup_months(read_source(spark, sf_dir, "google_ad_group_daily"), term_funnel(spark, sf_dir))


def display_source_job(spark, sf_dir: str) -> DataFrame:
    """Reporting bucket of every (source, campaign) of the campaign report."""
    return display_sources(campaign_report_job(spark, sf_dir))


def campaign_roas(spark, sf_dir: str) -> DataFrame:
    """Monthly matured return on ad spend."""
    return roas(campaign_report_job(spark, sf_dir))


def channel_cac_monthly(spark, sf_dir: str) -> DataFrame:
    """Monthly customer acquisition cost per brand and channel."""
    return channel_cac(_spend(spark, sf_dir), _prospects(spark, sf_dir))


def channel_mix_monthly(spark, sf_dir: str) -> DataFrame:
    """Monthly channel shares of prospects and users."""
    return channel_mix(_prospects(spark, sf_dir))


def brand_daily_kpis(spark, sf_dir: str) -> DataFrame:
    """One row per brand and day with spend, new users, revenue and gross profit."""
    from tideway.plans.finance import finance_metrics_financial

    return brand_kpis(_spend(spark, sf_dir), _prospects(spark, sf_dir), finance_metrics_financial(spark, sf_dir),
                      DEFAULT.tracking_start.date(), dt.date(2024, 12, 31))


def channel_value_monthly(spark, sf_dir: str) -> DataFrame:
    """Matured new-user value per brand, channel and month."""
    return channel_value(_prospects(spark, sf_dir))


def campaign_revenue_outlook(spark, sf_dir: str) -> DataFrame:
    """Expected 90-day revenue per campaign and month."""
    return revenue_outlook(_prospects(spark, sf_dir))


def revenue_reconciliation(spark, sf_dir: str) -> DataFrame:
    """Website purchase revenue against ledger revenue per brand and day."""
    from tideway.plans.events import web_events_unify
    from tideway.plans.ledger import ledger_normalize

    return reconcile_revenue(web_events_unify(spark, sf_dir), ledger_normalize(spark, sf_dir),
                             DEFAULT.tracking_start.date())
