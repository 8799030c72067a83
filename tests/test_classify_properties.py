"""The UTM classifier against a plain-Python reading of the rules, on generated tags."""

from __future__ import annotations

import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tideway.functions.classify import with_utm_labels

PIECES = ["organic", "email", "referral", "referrral", "cpc", "google", "social", "facebook", "paidfb", "display",
          "adroll", "partner", "performancemax", "youtube", "affiliate", "bing", "fb", "adwords", "sailthru",
          "SendGrid", "Transactional", "confirmationlink", "<NA>", "x", " ", "_"]


def _wide(s: str) -> str:
    return "".join(chr(ord(c) + 0xFEE0) if "!" <= c <= "~" else c for c in s)


tag = st.one_of(
    st.none(),
    st.lists(st.sampled_from(PIECES), min_size=1, max_size=3).map("".join),
    st.lists(st.sampled_from(PIECES), min_size=1, max_size=2).map(lambda p: _wide("".join(p))),
    st.lists(st.sampled_from(PIECES), min_size=1, max_size=2).map(lambda p: "".join(p).upper()),
)
campaign = st.one_of(st.none(), st.sampled_from(["haul_spring", "ski_x", "free_ship", "brand", "Haul_x", "tote_"]))


def _has(text, *needles):
    if text is None:
        return False
    t = unicodedata.normalize("NFKC", text).lower()
    return any(n.lower() in t for n in needles)


def expected(m, s, c):
    ms = None if m is None or s is None else m + s
    if m is None or s is None or _has(ms, "organic"):
        ch = "Organic"
    elif _has(ms, "email"):
        ch = "Email"
    elif _has(ms, "referral", "referrral"):
        ch = "Referral"
    elif _has(ms, "cpc") or _has(s, "google"):
        ch = "Paid Search"
    elif _has(ms, "social", "facebook", "paidfb"):
        ch = "Paid Social"
    elif _has(ms, "display", "adroll"):
        ch = "Display"
    elif _has(ms, "partner"):
        ch = "Partner"
    elif _has(ms, "performancemax"):
        ch = "Performance Max"
    elif _has(ms, "youtube"):
        ch = "YouTube"
    elif _has(ms, "affiliate"):
        ch = "Affiliate"
    else:
        ch = "Other"
    paid = "Bing" if _has(s, "bing") else "Facebook" if _has(s, "facebook", "fb") else \
        "Google" if _has(s, "google", "adwords") else None
    if paid:
        src = paid
    elif _has(s, "email"):
        src = "Sailthru"
    elif _has(s, "organic") or s == "<NA>" or s is None:
        src = "Organic"
    else:
        src = s
    non_email = s is not None and m is not None and m.lower() != "email" and s.lower() != "sailthru"
    prefixes = ("haul_", "ski_", "tote_", "camp_", "bag_", "school_", "free_")
    transactional = m == "email" and (
        (c is not None and c.startswith(prefixes)) or s == "SendGrid" or _has(s, "Transactional", "confirmationlink")
    )
    return ch, src, paid, paid is not None, non_email, bool(transactional)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(tag, tag, campaign), min_size=1, max_size=40))
def test_labels_follow_the_rules(spark, rows):
    df = spark.createDataFrame(rows, "m string, s string, c string")
    got = with_utm_labels(df, "m", "s", "c").collect()
    for r in got:
        assert (r["channel"], r["source"], r["paid_digital"], r["is_paid_digital"], r["is_non_email_source"],
                r["is_transaction_email"]) == expected(r["m"], r["s"], r["c"]), (r["m"], r["s"], r["c"])
