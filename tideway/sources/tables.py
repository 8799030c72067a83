"""Declared schemas of the landed source tables and the reader that uses them.

Sources are read with their schema declared, never inferred, so a changed
upstream export fails loudly instead of silently shifting types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tideway.session import ensure_utc

_SHIP_POINT = (
    "struct<cruise: bigint, city: string, company_name: string, delivery_address_line: string, "
    "delivery_address_line_1: string, facility_id: string, state: string, zip5: string, country_code: string>"
)

_EVENT_COMMON = (
    "id string, anonymous_id string, user_id string, context_session_id bigint, context_page_url string, "
    "context_page_tab_url string, context_page_path string"
)
_UTM = "context_campaign_medium string, context_campaign_source string, context_campaign_name string, context_campaign_term string"

SCHEMAS: dict[str, str] = {
    "page_views": f"{_EVENT_COMMON}, referring_domain string, {_UTM}, timestamp timestamp, loaded_at timestamp",
    "track_events": (
        f"{_EVENT_COMMON}, event string, {_UTM}, user_email string, ecommerce_purchase_action_field_user_id string, "
        "ecommerce_purchase_action_field_revenue string, timestamp timestamp, loaded_at timestamp"
    ),
    "app_users": (
        "_id string, email string, registration_domain string, created_at timestamp, segment_user_profile_gender string, "
        "segment_user_profile_is_pro boolean, segment_user_profile_is_admin boolean, segment_user_profile_is_vip boolean, "
        "segment_user_profile_is_user boolean, segment_user_profile_is_travel_agent boolean, provider string, "
        "registered_device string, registration_location string, segment_user_profile_country_of_residence string, "
        "country_code string, club_name string, default_address_id string, last_sign_in_ip string, affiliate_id string, "
        "hear_about_us string, birth_date date, sign_in_count bigint"
    ),
    "ledger_lines": (
        "transaction_id string, internal_transaction_id string, transaction_date_financial date, "
        "transaction_timestamp_financial timestamp, transaction_date_action date, transaction_date_action_timestamp timestamp, "
        "shipment_created_at date, shipment_created_at_timestamp timestamp, estimated_ship_date date, "
        "shipment_actual_delivery date, shipment_estimated_delivery date, order_line_item_price_cents bigint, "
        "price_cents bigint, cost_cents bigint, v5_insurance_value bigint, brand string, brand_id string, shipment_id string, "
        "state string, transaction_type string, transaction_state string, v5_product_type string, v5_product_full_name string, "
        "v5_product_id string, sku string, carrier string, carrier_id string, carrier_display_name string, "
        "carrier_service_level_id string, carrier_service_level_report_name string, carrier_tracking_id string, "
        "origination_ship_point_facility_id string, origination_ship_point_company_name string, "
        "origination_ship_point_delivery_address_line string, origination_ship_point_delivery_address_line_1 string, "
        "origination_ship_point_city string, origination_ship_point_state string, origination_ship_point_zip5 string, "
        "origination_ship_point_country_code string, destination_ship_point_facility_id string, "
        "destination_ship_point_company_name string, destination_ship_point_delivery_address_line string, "
        "destination_ship_point_delivery_address_line_1 string, destination_ship_point_city string, "
        "destination_ship_point_state string, destination_ship_point_zip5 string, destination_ship_point_country_code string, "
        "coupon_id string, item_type_temp string, shipment_leg_id string, micro_site_id string, order_id string, "
        "order_id_internal string, order_line_item_category string, order_line_item_id string, payment_method_id string, "
        "payment_method string, payment_method_type string, shipment_state string, tracking_id string, traveler_id string, "
        "traveler_email string, traveler_name string, user_email string, user_id string, booked_by_csr_user_id string, "
        "user_is_admin boolean, user_is_pro boolean"
    ),
    "v5_shipments": (
        "_id string, order_id string, tracking_id string, carrier_id string, carrier_service_level_id string, "
        "carrier_tracking_id string, state string, leg_id string, club_session_id string, micro_site_id string, "
        "traveler_id string, user_id string, forced_action string, created_at timestamp, arrival_date timestamp, "
        "original_arrival_date timestamp, ship_date timestamp, original_ship_date timestamp, delivered_at timestamp, "
        "in_transit_at timestamp, forced_date timestamp, forced_delivered_at timestamp, force_delivered_at timestamp, "
        "estimated_carrier_delivery_date timestamp, padding_days bigint, range_padding_days bigint, "
        "deliverable_padding_days bigint, transit_days bigint, reactivated boolean, "
        f"origination_ship_point {_SHIP_POINT}, destination_ship_point {_SHIP_POINT}"
    ),
    "clubs": (
        "club_id string, name string, reporting_brand_id string, reporting_brand_name string, reporting_account_type string, "
        "ship_to_address_state string, no_pro boolean, pro_name string, user_id string, micro_site_id string, "
        "facility_type string"
    ),
    "micro_sites": "_id string, name string, sub_domain string",
    "travel_referrals": "order_id string, travel_network string, travel_company string, agent_name string",
    "person_links": "dlink_pid string, traveler_email string, traveler_name string",
    "google_campaign_daily": (
        "segments_date date, customer_id bigint, customer_descriptive_name string, campaign_id bigint, "
        "campaign_name string, campaign_budget_name string, campaign_advertising_channel_type string, "
        "metrics_cost_micros bigint, metrics_impressions bigint, metrics_clicks bigint"
    ),
    "google_ad_group_daily": (
        "segments_date date, customer_id bigint, campaign_id bigint, ad_group_campaign string, ad_group_id bigint, "
        "ad_group_name string, ad_group_type string, metrics_cost_micros bigint"
    ),
    "platform_spend_daily": (
        "platform string, report_date date, account_name string, campaign_name string, spend decimal(18,2), "
        "impressions bigint, clicks bigint"
    ),
}


def schema_of(name: str) -> StructType:
    """The declared schema of a source table."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    """Where a source table lives under a landing folder (one Parquet dataset per table)."""
    single = os.path.join(root, f"{name}.parquet")
    return single


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landed table with its declared schema.

    Column selection and filters applied later are pushed into the Parquet
    scan by Catalyst, so callers do not prune by hand.
    """
    ensure_utc(spark)
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


def read_source_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table as an append-only stream of its files, with its declared schema.

    A table landed as a folder streams every file added to it; a table landed
    as a single file streams that file. A micro-batch takes all files that wait,
    however many: the sinks bring results up to date once per batch, which costs
    about the same for one file as for a hundred.
    """
    ensure_utc(spark)
    reader = spark.readStream.schema(schema_of(name))
    path = table_path(root, name)
    if os.path.isdir(path) or "://" in path:
        return reader.parquet(path)
    return reader.option("basePath", root).parquet(f"{path}*")
