"""Business settings shared by every job.

All rule lists that decide labels (brand maps, channel rules, sentinel texts,
cut-off dates and horizons) live here as plain data, so a data team can change
them without touching the job code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Registration codes of the seven brands and the brand name each stands for.
BRAND_BY_REGISTRATION = {
    "haulquokka": "Haul Quokka",
    "skipelican": "Ski Pelican",
    "toteheron": "Tote Heron",
    "campotter": "Camp Otter",
    "bagibis": "Bag Ibis",
    "schoolmarten": "School Marten",
    "playlynx": "Play Lynx",
}

# Registrable web domains of the seven brands and the brand name each stands for.
BRAND_BY_DOMAIN = {
    "haulquokka.example": "Haul Quokka",
    "skipelican.example": "Ski Pelican",
    "toteheron.example": "Tote Heron",
    "campotter.example": "Camp Otter",
    "bagibis.example": "Bag Ibis",
    "schoolmarten.example": "School Marten",
    "playlynx.example": "Play Lynx",
}

# Web domains whose traffic is not the business's own and is left out of events.
BLOCKED_DOMAINS = ("cabinrent.example", "callcenter.example")

# Campaign-name prefixes of transactional e-mail sends.
TRANSACTION_EMAIL_PREFIXES = ("haul_", "ski_", "tote_", "camp_", "bag_", "school_", "free_")

# Google Ads channel types and the marketing channel each is reported as.
AD_CHANNEL_BY_TYPE = {
    "SEARCH": "Paid Search",
    "PERFORMANCE_MAX": "Performance Max",
    "VIDEO": "YouTube",
}

# Order line categories whose discounts count towards total_discount.
DISCOUNT_CATEGORIES = ("coupon", "wholesale", "upgrade", "comp", "bundle")

# Referral texts that mean "no real referral" once trimmed and lower-cased.
NON_REFERRAL_TEXTS = ("none", "n/a", "repeat customer", "happy previous customer", "not available")

# Events the track feed leaves to their own feeds or ignores.
TRACK_EXCLUDED_EVENTS = ("select_service_level", "purchase", "generate_lead")

UTC = dt.timezone.utc


@dataclass(frozen=True)
class Settings:
    """Cut-off dates, clock and horizons of one run.

    `as_of` is fixed once per run so every maturity mask in the run agrees.
    """

    tracking_start: dt.datetime = dt.datetime(2024, 4, 9, tzinfo=UTC)
    profiles_since: dt.datetime = dt.datetime(2019, 1, 1, tzinfo=UTC)
    travelers_since: dt.date = dt.date(2018, 1, 1)
    as_of: dt.datetime = dt.datetime(2025, 1, 15, tzinfo=UTC)
    report_zone: str = "America/New_York"
    prospect_horizons_days: tuple[int, ...] = (7, 14, 30, 60, 90)
    spend_horizons_days: tuple[int, ...] = (7, 14, 30, 60, 90)
    blocked_domains: tuple[str, ...] = BLOCKED_DOMAINS
    brand_by_domain: dict = field(default_factory=lambda: dict(BRAND_BY_DOMAIN))
    brand_by_registration: dict = field(default_factory=lambda: dict(BRAND_BY_REGISTRATION))

    @property
    def as_of_date(self) -> dt.date:
        return self.as_of.date()


DEFAULT = Settings()
