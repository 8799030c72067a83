"""The clean ledger: one row per raw financial line, with readable names.

Money stays in integer cents; text sentinels (`<NA>`) become NULL only on the
columns where the export uses them as "missing", because elsewhere the same
text is a meaningful value (for example facility ids of non-facility
addresses on shipments).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.functions.text import na

# (output name, raw column, clear the `<NA>` sentinel?)
_PLAIN_COLUMNS: tuple[tuple[str, str, bool], ...] = (
    ("price_cents", "order_line_item_price_cents", False),
    ("cost_cents", "cost_cents", False),
    ("insurance_value", "v5_insurance_value", False),
    ("brand", "brand", True),
    ("brand_id", "brand_id", True),
    ("shipment_id", "shipment_id", True),
    ("internal_transaction_id", "internal_transaction_id", False),
    ("transaction_id", "transaction_id", False),
    ("transaction_reporting_state", "state", True),
    ("transaction_type", "transaction_type", True),
    ("transaction_state", "transaction_state", True),
    ("product_type", "v5_product_type", False),
    ("product_name", "v5_product_full_name", True),
    ("product_id", "v5_product_id", False),
    ("product_sku", "sku", False),
    ("carrier", "carrier", False),
    ("carrier_id", "carrier_id", False),
    ("carrier_display_name", "carrier_display_name", True),
    ("carrier_service_level_id", "carrier_service_level_id", False),
    ("carrier_service_level_report_name", "carrier_service_level_report_name", True),
    ("carrier_tracking_id", "carrier_tracking_id", True),
)

_TAIL_COLUMNS: tuple[tuple[str, str, bool], ...] = (
    ("coupon_id", "coupon_id", True),
    ("item_type", "item_type_temp", True),
    ("leg_id", "shipment_leg_id", False),
    ("micro_site_id", "micro_site_id", True),
    ("order_id", "order_id", False),
    ("internal_order_id", "order_id_internal", True),
    ("order_line_item_category", "order_line_item_category", True),
    ("order_line_item_id", "order_line_item_id", True),
    ("payment_method_id", "payment_method_id", True),
    ("payment_method", "payment_method", False),
    ("payment_method_type", "payment_method_type", False),
    ("shipment_state", "shipment_state", True),
    ("tracking_id", "tracking_id", True),
    ("traveler_id", "traveler_id", True),
    ("traveler_email", "traveler_email", True),
    ("traveler_name", "traveler_name", True),
    ("user_email", "user_email", True),
    ("user_id", "user_id", True),
    ("booked_by_csr_user_id", "booked_by_csr_user_id", True),
    ("user_is_admin", "user_is_admin", False),
    ("user_is_pro", "user_is_pro", False),
)


def _col(out: str, raw: str, clear: bool) -> Column:
    return (na(F.col(raw)) if clear else F.col(raw)).alias(out)


def _ship_point(end: str) -> list[Column]:
    raw = f"{end}_ship_point"
    address = F.concat(
        na(F.col(f"{raw}_delivery_address_line")), F.lit(" "), na(F.col(f"{raw}_delivery_address_line_1"))
    )
    return [
        na(F.col(f"{raw}_facility_id")).alias(f"{end}_facility_id"),
        na(F.col(f"{raw}_company_name")).alias(f"{end}_company_name"),
        address.alias(f"{end}_delivery_address"),
        F.col(f"{raw}_city").alias(f"{end}_city"),
        F.col(f"{raw}_state").alias(f"{end}_state"),
        F.col(f"{raw}_zip5").alias(f"{end}_zip5"),
        F.col(f"{raw}_country_code").alias(f"{end}_country_code"),
    ]


def normalize_ledger(raw: DataFrame) -> DataFrame:
    """Project raw ledger lines onto the clean 65-column ledger.

    Dates stay dates; event times become UTC wall-clock times
    (`timestamp_ntz`). Nothing is filtered or de-duplicated: identical raw
    lines stay identical clean lines.
    """
    dates = [
        F.col("transaction_date_financial").alias("transaction_financial_date"),
        F.col("transaction_timestamp_financial").cast("timestamp_ntz").alias("transaction_financial_at"),
        F.col("transaction_date_action").alias("transaction_action_date"),
        F.col("transaction_date_action_timestamp").cast("timestamp_ntz").alias("transaction_action_at"),
        F.col("shipment_created_at").alias("shipment_created_date"),
        F.col("shipment_created_at_timestamp").cast("timestamp_ntz").alias("shipment_created_at"),
        F.col("estimated_ship_date").alias("shipment_estimated_ship_date"),
        F.col("shipment_actual_delivery").alias("shipment_actual_delivery_date"),
        F.col("shipment_estimated_delivery").alias("shipment_estimated_delivery_date"),
    ]
    return raw.select(
        *dates,
        *[_col(*c) for c in _PLAIN_COLUMNS],
        *_ship_point("origination"),
        *_ship_point("destination"),
        *[_col(*c) for c in _TAIL_COLUMNS],
    )


def ledger_normalize(spark, sf_dir: str) -> DataFrame:
    """Clean ledger read from a landing folder."""
    from tideway.sources.tables import read_source

    return normalize_ledger(read_source(spark, sf_dir, "ledger_lines"))
