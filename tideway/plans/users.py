"""User profiles, sign-up lifetime value and segment reports.

Sign-up LTV sums the raw ledger's `price_cents` of a user's lines by
shipment creation date, from the account's creation date up to (not
including) each horizon. Segment means are exact: values re-enter integer
cents before averaging.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.config import DEFAULT, Settings
from tideway.functions.text import lookup
from tideway.operators.horizons import window_sums
from tideway.sources.tables import read_source

PROFILE_COLUMNS = (
    "user_id", "registration_domain", "brand", "user_created_at", "email_domain", "gender", "is_pro", "is_admin",
    "is_vip", "is_user", "provider", "registered_device", "registration_location", "country", "country_code",
    "birth_date", "club_name", "default_address_id", "last_sign_in_ip", "affiliate_id", "hear_about_us",
    "sign_in_count",
)

SIGNUP_HORIZONS = {
    "day7_ltv": (7, "days"), "day30_ltv": (30, "days"), "day60_ltv": (60, "days"), "day90_ltv": (90, "days"),
    "day120_ltv": (120, "days"), "year1_ltv": (1, "years"), "year2_ltv": (2, "years"), "year3_ltv": (3, "years"),
    "year4_ltv": (4, "years"), "year5_ltv": (5, "years"),
}
LTV_COLUMNS = (*SIGNUP_HORIZONS, "full_ltv")
SEGMENT_MEANS = ("day30_ltv", "day90_ltv", "day120_ltv", "year1_ltv", "year2_ltv", "year3_ltv")

# Text that marks a missing club or survey answer (besides NULL).
BLANK_ANSWERS = ("", "<NA>", "none", "None")


def profiles(users: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Accounts created since the profile cut-off, with brand, e-mail domain and segment fields."""
    email = F.col("email")
    email_domain = F.when(F.contains(email, F.lit("@")), F.substring_index(F.substring_index(email, "@", 2), "@", -1))
    return users.where(F.col("created_at") >= F.lit(settings.profiles_since)).select(
        F.col("_id").alias("user_id"),
        "registration_domain",
        lookup(F.col("registration_domain"), settings.brand_by_registration).alias("brand"),
        F.col("created_at").alias("user_created_at"),
        email_domain.alias("email_domain"),
        F.col("segment_user_profile_gender").alias("gender"),
        F.col("segment_user_profile_is_pro").alias("is_pro"),
        F.col("segment_user_profile_is_admin").alias("is_admin"),
        F.col("segment_user_profile_is_vip").alias("is_vip"),
        F.col("segment_user_profile_is_user").alias("is_user"),
        "provider", "registered_device", "registration_location",
        F.col("segment_user_profile_country_of_residence").alias("country"),
        "country_code", "birth_date", "club_name", "default_address_id", "last_sign_in_ip", "affiliate_id",
        "hear_about_us", "sign_in_count",
    )


def with_signup_ltv(profile_rows: DataFrame, raw_ledger: DataFrame) -> DataFrame:
    """Add revenue within 7 days to 5 years of sign-up, and in total since sign-up (0 when none)."""
    lines = raw_ledger.select("user_id", "brand", F.col("shipment_created_at").alias("_day"), "price_cents")
    anchors = profile_rows.where(F.col("brand").isNotNull()).select(
        "user_id", "brand", F.to_date("user_created_at").alias("_anchor")
    )
    sums = window_sums(anchors, lines, ["user_id", "brand"], "_anchor", "_day", "price_cents", SIGNUP_HORIZONS,
                       total="full_ltv")
    out = profile_rows.withColumn("_anchor", F.to_date("user_created_at")).join(
        sums, ["user_id", "brand", "_anchor"], "left"
    )
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in LTV_COLUMNS}).drop("_anchor")


def user_value_rows(users: DataFrame, raw_ledger: DataFrame, homes: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per profile: profile fields, home city, state and zip, and sign-up LTV."""
    p = with_signup_ltv(profiles(users, settings), raw_ledger)
    out = p.join(homes, "user_id", "left")
    return out.select(*PROFILE_COLUMNS, "user_geo", "user_state", "user_zip", *LTV_COLUMNS)


def exact_mean(c: Column) -> Column:
    """Mean of currency values computed from integer cents."""
    return F.sum(F.round(c * 100).cast("bigint")) / F.count(c) / 100


def segment_ltv(values: DataFrame, dimension: Column, name: str, min_users: int = 50) -> DataFrame:
    """Mean sign-up LTV at six horizons per brand and dimension value, for non-pro users.

    Rows whose dimension is NULL are left out; only groups of more than
    `min_users` users are kept.
    """
    rows = values.where(F.col("is_pro").eqNullSafe(False)).withColumn(name, dimension).where(F.col(name).isNotNull())
    g = rows.groupBy("brand", name).agg(
        F.count(F.lit(1)).alias("total_users"), *[exact_mean(F.col(c)).alias(c) for c in SEGMENT_MEANS]
    )
    return g.where(F.col("total_users") > min_users)


def _blank_like(c: Column) -> Column:
    return c.isin(*BLANK_ANSWERS) | (F.upper(c) == "N/A") | (F.lower(c) == "na")


def club_dimension(c: Column) -> Column:
    """Club name, with blank-like text as 'No-Club' (NULL stays NULL)."""
    return F.when(_blank_like(c), F.lit("No-Club")).otherwise(c)


def survey_dimension(c: Column) -> Column:
    """Survey answer, with NULL and blank-like text as 'NA'."""
    return F.when(c.isNull() | _blank_like(c), F.lit("NA")).otherwise(c)


def country_dimension(c: Column) -> Column:
    """Country of residence with the code 'US' spelled out."""
    return F.when(c == "US", F.lit("United States")).otherwise(c)


def cohort_ltv(values: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Mean sign-up LTV per brand and sign-up month, counting only users old enough for each horizon."""
    rows = values.where(F.col("is_pro").eqNullSafe(False) & F.col("is_admin").eqNullSafe(False))
    horizons = {"day30_ltv": 30, "day90_ltv": 90, "day120_ltv": 120, "year1_ltv": 365, "year2_ltv": 730,
                "year3_ltv": 1095}
    means = [
        exact_mean(F.when(F.col("user_created_at") < F.lit(as_of - dt.timedelta(days=n)), F.col(c))).alias(c)
        for c, n in horizons.items()
    ]
    return rows.groupBy("brand", F.trunc(F.to_date("user_created_at"), "month").alias("user_created")).agg(
        F.count(F.lit(1)).alias("total_users"), exact_mean(F.col("day7_ltv")).alias("day7_ltv"), *means
    )


# ---- jobs over a landing folder -------------------------------------------------------------


def user_profiles(spark, sf_dir: str) -> DataFrame:
    """Profiles of accounts created since 2019."""
    return profiles(read_source(spark, sf_dir, "app_users"))


def signup_ltv(spark, sf_dir: str) -> DataFrame:
    """Sign-up revenue windows per user."""
    p = with_signup_ltv(profiles(read_source(spark, sf_dir, "app_users")), read_source(spark, sf_dir, "ledger_lines"))
    return p.select("user_id", "brand", *LTV_COLUMNS)


def user_value(spark, sf_dir: str) -> DataFrame:
    """Published users table: profile, home locations and sign-up LTV."""
    from tideway.plans.shipments import home_locations, location_counts

    homes = home_locations(location_counts(read_source(spark, sf_dir, "v5_shipments")))
    return user_value_rows(read_source(spark, sf_dir, "app_users"), read_source(spark, sf_dir, "ledger_lines"), homes)


def _segment(spark, sf_dir, column: str, dimension: Column | None = None, min_users: int = 50) -> DataFrame:
    values = user_value(spark, sf_dir)
    dim = F.col(column) if dimension is None else dimension
    out = segment_ltv(values, dim, column, min_users)
    return out.select("brand", column, "total_users", *SEGMENT_MEANS)


def segment_ltv_channel(spark, sf_dir: str) -> DataFrame:
    """Mean LTV per brand and the marketing channel that won the user; users no tracked visit of that brand explains are left out."""
    from tideway.plans.attribution import prospect_attribution

    won = prospect_attribution(spark, sf_dir).where("user_id is not null").select(
        F.col("user_id").alias("_user"), F.col("brand").alias("_brand"), "channel"
    )
    values = user_value(spark, sf_dir)
    same = (values["user_id"] == won["_user"]) & values["brand"].eqNullSafe(won["_brand"])
    return segment_ltv(values.join(won, same), F.col("channel"), "channel").select("brand", "channel", "total_users", *SEGMENT_MEANS)


def segment_ltv_city(spark, sf_dir: str) -> DataFrame:
    """Mean LTV per brand and home city."""
    return _segment(spark, sf_dir, "user_geo")


def segment_ltv_state(spark, sf_dir: str) -> DataFrame:
    """Mean LTV per brand and home state."""
    return _segment(spark, sf_dir, "user_state")


def segment_ltv_zip(spark, sf_dir: str) -> DataFrame:
    """Mean LTV per brand and home zip."""
    return _segment(spark, sf_dir, "user_zip")


def segment_ltv_club(spark, sf_dir: str) -> DataFrame:
    """Mean LTV per brand and club."""
    return _segment(spark, sf_dir, "club_name", club_dimension(F.col("club_name")))


def segment_ltv_hear_about_us(spark, sf_dir: str) -> DataFrame:
    """Mean LTV per brand and survey answer."""
    return _segment(spark, sf_dir, "hear_about_us", survey_dimension(F.col("hear_about_us")))


def segment_ltv_device(spark, sf_dir: str) -> DataFrame:
    """Mean LTV per brand and registration device."""
    return _segment(spark, sf_dir, "registered_device")


def segment_ltv_country(spark, sf_dir: str) -> DataFrame:
    """Mean LTV per brand and country of residence."""
    return _segment(spark, sf_dir, "country", country_dimension(F.col("country")))


def cohort_ltv_monthly(spark, sf_dir: str, as_of: dt.datetime = DEFAULT.as_of) -> DataFrame:
    """Mean LTV per brand and sign-up month, matured users only per horizon."""
    return cohort_ltv(user_value(spark, sf_dir), as_of)
