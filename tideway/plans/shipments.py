"""Shipment facts, shippers' home locations and carrier delivery performance.

Home locations are computed from one scan of the shipments: each shipment
is fanned out to (end, level) rows, counted once, and the modal location of
every (user, level, end) is chosen by a `min` over a struct, which Spark
combines map-side even for accounts that ship thousands of times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.sources.tables import read_source

ENDS = ("origination", "destination")
LEVELS = ("city", "state", "zip")
# Sentinels the shipment documents use for "not a facility".
NON_FACILITY = ("<NA>", "<N/A>")
# Columns of the shipment facts that reports read; the ad-hoc table holds all of them.
REPORTED = (
    "created_date", "created_at", "arrival_date", "ship_date", "delivered_date", "delivered_at", "in_transit_at",
    "forced_action_at", "force_delivered_at", "forced_delivered_date", "estimated_carrier_delivery_date", "shipment_id",
    "order_id", "tracking_id", "base_tracking_id", "carrier_id", "shipment_state", "user_id",
    "origination_city", "origination_state", "origination_zip_code", "origination_country_code", "origination_facility_id",
    "full_origination_address_line", "destination_city", "destination_state", "destination_zip_code",
    "destination_country_code", "destination_facility_id", "full_destination_address_line",
    "origination_cruise_flag", "destination_cruise_flag", "cruise_shipment_flag",
)
HOME_COLUMNS = {"city": "user_geo", "state": "user_state", "zip": "user_zip"}


def _ntz(c: str) -> Column:
    return F.col(c).cast("timestamp_ntz")


def flatten_shipments(raw: DataFrame) -> DataFrame:
    """One analysis row per shipment document: dates, ids, both ship points and cruise flags.

    `force_delivered_at` comes from `forced_delivered_at` while
    `forced_delivered_date` comes from `force_delivered_at`; the documents use
    both spellings and both are kept as the business reads them.
    """
    def point(end: str) -> list[Column]:
        sp = F.col(f"{end}_ship_point")
        return [
            sp["city"].alias(f"{end}_city"),
            sp["state"].alias(f"{end}_state"),
            sp["zip5"].alias(f"{end}_zip_code"),
            sp["country_code"].alias(f"{end}_country_code"),
            sp["company_name"].alias(f"{end}_name"),
            sp["delivery_address_line"].alias(f"{end}_address_line"),
            sp["delivery_address_line_1"].alias(f"{end}_address_line_1"),
            F.nullif(sp["facility_id"], F.lit("<N/A>")).alias(f"{end}_facility_id"),
            F.concat(sp["delivery_address_line"], F.lit(" "), sp["delivery_address_line_1"]).alias(
                f"full_{end}_address_line"
            ),
        ]

    o_cruise = F.col("origination_ship_point")["cruise"]
    d_cruise = F.col("destination_ship_point")["cruise"]
    return raw.select(
        F.to_date("created_at").alias("created_date"),
        _ntz("created_at").alias("created_at"),
        F.to_date("arrival_date").alias("arrival_date"),
        F.to_date("original_arrival_date").alias("original_arrival_date"),
        F.to_date("ship_date").alias("ship_date"),
        F.to_date("original_ship_date").alias("original_ship_date"),
        F.to_date("delivered_at").alias("delivered_date"),
        _ntz("delivered_at").alias("delivered_at"),
        F.to_date("in_transit_at").alias("in_transit_date"),
        _ntz("in_transit_at").alias("in_transit_at"),
        _ntz("forced_date").alias("forced_action_at"),
        F.to_date("forced_date").alias("forced_action_date"),
        _ntz("forced_delivered_at").alias("force_delivered_at"),
        F.to_date("force_delivered_at").alias("forced_delivered_date"),
        F.to_date("estimated_carrier_delivery_date").alias("estimated_carrier_delivery_date"),
        F.col("_id").alias("shipment_id"),
        "order_id", "tracking_id",
        F.replace(F.col("tracking_id"), F.lit(" -r"), F.lit("")).alias("base_tracking_id"),
        "carrier_id", "carrier_service_level_id", "carrier_tracking_id",
        F.col("state").alias("shipment_state"),
        "leg_id",
        F.nullif("club_session_id", F.lit("<NA>")).alias("club_session_id"),
        F.nullif("micro_site_id", F.lit("<NA>")).alias("micro_site_id"),
        "traveler_id", "user_id",
        "padding_days", "range_padding_days", "deliverable_padding_days", "transit_days",
        F.nullif("forced_action", F.lit("<NA>")).alias("forced_action"),
        "reactivated",
        *point("origination"),
        *point("destination"),
        o_cruise.alias("origination_cruise_flag"),
        d_cruise.alias("destination_cruise_flag"),
        F.when((o_cruise == 1) | (d_cruise == 1), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("cruise_shipment_flag"),
    )


def _location(sp: Column, level: str) -> Column:
    cc, st = sp["country_code"], sp["state"]
    if level == "city":
        return F.concat(cc, F.lit("-"), st, F.lit("-"), sp["city"])
    if level == "state":
        return F.concat(cc, F.lit("-"), st)
    return F.concat(cc, F.lit("-"), sp["zip5"])


def location_counts(raw: DataFrame) -> DataFrame:
    """Non-cancelled shipments per (end, level, user, location) from or to a non-facility address.

    Each shipment is fanned out to its six (end, level) locations in one
    pass and counted in one aggregation.
    """
    base = raw.where(
        F.col("state").isNotNull() & (F.col("state") != "cancelled") & F.col("user_id").isNotNull()
    )
    entries = []
    for end in ENDS:
        sp = F.col(f"{end}_ship_point")
        eligible = sp.isNotNull() & F.coalesce(sp["facility_id"].isin(*NON_FACILITY), F.lit(False))
        for level in LEVELS:
            entries.append(F.when(eligible, F.struct(F.lit(end).alias("end_point"), F.lit(level).alias("level"),
                                                     _location(sp, level).alias("location"))))
    fanned = base.select("user_id", F.explode(F.filter(F.array(*entries), lambda x: x.isNotNull())).alias("_e"))
    return fanned.groupBy("_e.end_point", "_e.level", "user_id", "_e.location").agg(
        F.count(F.lit(1)).alias("shipments")
    ).select("end_point", "level", "user_id", "location", "shipments")


def home_locations(counts: DataFrame, levels: tuple[str, ...] = LEVELS) -> DataFrame:
    """Per user, the modal origin location of each level, else the modal destination.

    The mode has the most shipments; ties go to the least location text,
    with a NULL location after non-NULL ones of equal count. One row per
    user present at either end, one column per level.
    """
    rec = F.struct((-F.col("shipments")).alias("_n"), F.col("location").isNull().alias("_null"), F.col("location"))
    aggs = []
    for level in levels:
        for end in ENDS:
            aggs.append(F.min(F.when((F.col("level") == level) & (F.col("end_point") == end), rec)).alias(f"_{level}_{end}"))
    g = counts.where(F.col("level").isin(*levels)).groupBy("user_id").agg(*aggs)
    return g.select(
        "user_id",
        *[F.coalesce(F.col(f"_{lv}_origination.location"), F.col(f"_{lv}_destination.location")).alias(HOME_COLUMNS[lv])
          for lv in levels],
    )


def delivery_delay(facts: DataFrame) -> DataFrame:
    """On-time rate and mean delay (days) per carrier and ship month, for delivered shipments."""
    rows = facts.where(
        F.col("delivered_date").isNotNull() & F.col("arrival_date").isNotNull()
        & ~F.col("shipment_state").eqNullSafe("cancelled")
    )
    g = rows.groupBy("carrier_id", F.trunc("ship_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count(F.when(F.col("delivered_date") <= F.col("arrival_date"), 1)).alias("on_time"),
        F.avg(F.datediff("delivered_date", "arrival_date")).alias("mean_delay_days"),
    )
    return g.select("carrier_id", "month", "delivered", "on_time", (F.col("on_time") / F.col("delivered")).alias("on_time_rate"),
                    "mean_delay_days")


# ---- jobs over a landing folder -------------------------------------------------------------


def _raw(spark, sf_dir):
    return read_source(spark, sf_dir, "v5_shipments")


def shipment_facts(spark, sf_dir: str) -> DataFrame:
    """Flattened shipments: the columns that reports read."""
    return flatten_shipments(_raw(spark, sf_dir)).select(*REPORTED)


def location_counts_job(spark, sf_dir: str) -> DataFrame:
    """Shipment counts per user, end, level and location."""
    return location_counts(_raw(spark, sf_dir))


def _home(spark, sf_dir, level):
    return home_locations(location_counts(_raw(spark, sf_dir)), (level,))


def user_home_city(spark, sf_dir: str) -> DataFrame:
    """Each shipper's home city."""
    return _home(spark, sf_dir, "city")


def user_home_state(spark, sf_dir: str) -> DataFrame:
    """Each shipper's home state."""
    return _home(spark, sf_dir, "state")


def user_home_zip(spark, sf_dir: str) -> DataFrame:
    """Each shipper's home zip code."""
    return _home(spark, sf_dir, "zip")


def delivery_delay_by_carrier(spark, sf_dir: str) -> DataFrame:
    """Monthly on-time delivery per carrier."""
    return delivery_delay(flatten_shipments(_raw(spark, sf_dir)))
