"""Ordered rule classifiers over UTM tags and report keys (first matching rule wins)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.config import AD_CHANNEL_BY_TYPE, TRANSACTION_EMAIL_PREFIXES
from tideway.functions.text import NA, contains_ci, fold, lookup, starts_with_any

# Marketing channel rules over medium||source, in order: (channel, substrings of medium||source,
# substrings of source alone). The first rule with any hit wins; untagged traffic is Organic.
CHANNEL_RULES: tuple[tuple[str, tuple[str, ...], tuple[str, ...]], ...] = (
    ("Organic", ("organic",), ()),
    ("Email", ("email",), ()),
    ("Referral", ("referral", "referrral"), ()),
    ("Paid Search", ("cpc",), ("google",)),
    ("Paid Social", ("social", "facebook", "paidfb"), ()),
    ("Display", ("display", "adroll"), ()),
    ("Partner", ("partner",), ()),
    ("Performance Max", ("performancemax",), ()),
    ("YouTube", ("youtube",), ()),
    ("Affiliate", ("affiliate",), ()),
)

# Paid platforms recognised in the source tag, in order.
PAID_SOURCE_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Bing", ("bing",)),
    ("Facebook", ("facebook", "fb")),
    ("Google", ("google", "adwords")),
)


def _any(folded: Column, needles: tuple[str, ...]) -> Column:
    """Whether an already folded text contains any of the (lower-case) needles."""
    out = F.lit(False)
    for n in needles:
        out = out | F.contains(folded, F.lit(n.lower()))
    return out


def channel(medium: Column, source: Column, folded_ms: Column | None = None, folded_s: Column | None = None) -> Column:
    """Marketing channel from UTM medium and source.

    `folded_ms` and `folded_s` may pass precomputed `fold(medium||source)`
    and `fold(source)` so a wide projection folds each tag only once.
    """
    ms = fold(F.concat(medium, source)) if folded_ms is None else folded_ms
    sf = fold(source) if folded_s is None else folded_s
    expr = F.when(medium.isNull() | source.isNull(), F.lit("Organic"))
    for name, on_both, on_source in CHANNEL_RULES:
        expr = expr.when(_any(ms, on_both) | _any(sf, on_source), F.lit(name))
    return expr.otherwise(F.lit("Other"))


def paid_digital(source: Column, folded_s: Column | None = None) -> Column:
    """Paid platform named by the source tag, else NULL."""
    sf = fold(source) if folded_s is None else folded_s
    expr = None
    for name, needles in PAID_SOURCE_RULES:
        cond = _any(sf, needles)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def traffic_source(source: Column, folded_s: Column | None = None) -> Column:
    """Canonical traffic source; the raw tag when no rule applies."""
    sf = fold(source) if folded_s is None else folded_s
    expr = None
    for name, needles in PAID_SOURCE_RULES:
        cond = _any(sf, needles)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    expr = expr.when(_any(sf, ("email",)), F.lit("Sailthru"))
    expr = expr.when(_any(sf, ("organic",)) | (source == NA) | source.isNull(), F.lit("Organic"))
    return expr.otherwise(source)


def is_non_email_source(medium: Column, source: Column) -> Column:
    """Whether a touch may receive attribution credit (never NULL)."""
    cond = source.isNotNull() & (F.lower(medium) != "email") & (F.lower(source) != "sailthru")
    return F.coalesce(cond, F.lit(False))


def is_transaction_email(medium: Column, source: Column, campaign: Column, folded_s: Column | None = None) -> Column:
    """Whether a tagged visit came from a transactional e-mail (never NULL)."""
    sf = fold(source) if folded_s is None else folded_s
    cond = (medium == "email") & (
        starts_with_any(campaign, TRANSACTION_EMAIL_PREFIXES)
        | (source == "SendGrid")
        | _any(sf, ("Transactional", "confirmationlink"))
    )
    return F.coalesce(cond, F.lit(False))


UTM_LABELS = ("channel", "source", "paid_digital", "is_paid_digital", "is_non_email_source", "is_transaction_email")


def with_utm_labels(df: DataFrame, medium: str, source: str, campaign: str) -> DataFrame:
    """Add the six UTM labels to `df`, folding each tag once per row."""
    folded = df.withColumns({"_msf": fold(F.concat(F.col(medium), F.col(source))), "_sf": fold(F.col(source))})
    m, s, c = F.col(medium), F.col(source), F.col(campaign)
    ms, sf = F.col("_msf"), F.col("_sf")
    paid = paid_digital(s, sf)
    labels = {
        "channel": channel(m, s, ms, sf),
        "source": traffic_source(s, sf),
        "paid_digital": paid,
        "is_paid_digital": paid.isNotNull(),
        "is_non_email_source": is_non_email_source(m, s),
        "is_transaction_email": is_transaction_email(m, s, c, sf),
    }
    return folded.withColumns(labels).drop("_msf", "_sf")


def ad_channel(campaign_type: Column) -> Column:
    """Marketing channel of a Google Ads campaign type; NULL for other types."""
    return lookup(campaign_type, AD_CHANNEL_BY_TYPE)


def display_source(source: Column, campaign: Column, adgroup_level: bool = False,
                   overrides: dict[tuple[str, str], str] | None = None) -> Column:
    """Reporting bucket of a (source, campaign) pair.

    Google Performance Max first, then brand and non-brand search for Bing
    and Google, then named sources; at ad-group level the named-source and
    catch-all arms give NULL. `overrides` maps exact (source, campaign) pairs
    to a bucket and is tested before every rule, so a hand-named campaign
    (an old brand campaign without `_brand_` in its name) can be placed.
    """
    search = source.isin("Bing", "Google")
    expr = None
    for (src, camp), bucket in (overrides or {}).items():
        cond = (source == src) & (campaign == camp)
        expr = F.when(cond, F.lit(bucket)) if expr is None else expr.when(cond, F.lit(bucket))
    pmax = (source == "Google") & contains_ci(campaign, "pmax")
    expr = F.when(pmax, F.lit("Google - Pmax")) if expr is None else expr.when(pmax, F.lit("Google - Pmax"))
    expr = (
        expr
        .when(search & contains_ci(campaign, "_brand_"), F.concat(source, F.lit(" - Brand")))
        .when(search & campaign.isNotNull(), F.concat(source, F.lit(" - Non-Brand")))
    )
    if adgroup_level:
        return expr
    return expr.when(source.isin("Offline", "Organic", "Facebook"), source).otherwise(F.lit("Other Sources"))
