"""Identity and first-touch rules on hand-made rows; devices, accounts and addresses are made up for these tests."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F

from tideway.functions.text import contains_ci
from tideway.plans.attribution import MILESTONE_COLUMNS, first_touches, identify, milestones

DAY = lambda n, hour=12: dt.datetime(2024, 6, n, hour)
USERS = "_id string, email string, created_at timestamp, registration_domain string, segment_user_profile_is_admin boolean, segment_user_profile_is_pro boolean"


@pytest.fixture(scope="module")
def linked(spark):
    users = spark.createDataFrame([
        ("u1", "one@example.org", DAY(10), None, None, True), ("u2", "two@example.org", DAY(12), "skipelican", False, None),
        ("u3", "two@example.org", DAY(13), "toteheron", True, False), ("u4", None, DAY(1), "bagibis", None, None),
    ], USERS)
    visits = [  # device, brand, user id, lead e-mail, first event
        ("cookie", "A", "u1", None, DAY(5)), ("both", "A", "u1", "two@example.org", DAY(5)), ("mail", "A", None, "two@example.org", DAY(5)),
        ("no brand", None, None, "two@example.org", DAY(5)), ("case", "A", None, "Two@example.org", DAY(5)), ("late", "A", "u4", None, DAY(5)),
        ("gone", "A", "u9", "two@example.org", DAY(5)), ("unknown", "A", "u9", None, DAY(5)),
    ]
    rows = spark.createDataFrame(visits, "anonymous_id string, brand string, user_id string, user_email string, first_event_at timestamp")
    text = {"anonymous_id", "brand", "user_id", "user_email"}
    blank = {c: F.lit(None).cast("timestamp" if c.endswith("_at") else "long") for c in MILESTONE_COLUMNS if c not in text | {"first_event_at"}}
    return identify(rows.withColumns(blank), users)


def test_accounts_of_each_device(linked):
    got = {}
    for r in linked.collect():
        got.setdefault(r["anonymous_id"], set()).add(
            (r["user_id"], r["user_created_at"], r["registration_domain"], r["is_admin"], r["is_pro"], r["user_conversion_type"], r["user_type"]))
    new = "user-created-post-rudder"
    assert got == {
        "cookie": {("u1", DAY(10), None, None, True, "cookie", new)},
        # the cookie account's fields come first, what it lacks is filled from each e-mail account
        "both": {("u1", DAY(10), "skipelican", False, True, "cookie", new), ("u1", DAY(10), "toteheron", True, True, "cookie", new)},
        "mail": {("u2", DAY(12), "skipelican", False, None, "email", new), ("u3", DAY(13), "toteheron", True, False, "email", new)},
        "no brand": {(None, None, None, None, None, "none", "prospect")},
        "case": {(None, None, None, None, None, "none", "prospect")},
        "gone": {("u9", DAY(12), "skipelican", False, None, "cookie", new), ("u9", DAY(13), "toteheron", True, False, "cookie", new)},
    }


def test_prospects_are_credited_to_touches_before_their_first_event(spark, linked):
    touches = [("case", DAY(2), "e1"), ("case", DAY(6), "e2"), ("cookie", DAY(2), "e3"), ("cookie", DAY(10, 23), "e5"), ("cookie", DAY(11), "e6")]
    events = spark.createDataFrame(
        [(d, at, i, "Email", "S", "m", "s", "c", "t", "u", True) for d, at, i in touches],
        "anonymous_id string, timestamp_utc timestamp, id string, channel string, source string, utm_medium string, utm_source string, "
        "utm_campaign string, utm_term string, url string, is_non_email_source boolean")
    got = {r["anonymous_id"]: (r["attribution_at"], r["channel"]) for r in first_touches(linked, events).collect()}
    assert got["case"] == (DAY(2), "Email")
    assert got["cookie"] == (DAY(10, 23), "Email")  # later on the sign-up day still counts, before the first event does not
    assert got["mail"] == (DAY(5), "Organic") and "no brand" not in got


def test_substring_tests_follow_unicode_normal_form(spark):
    texts = ["aﬃliate", "AFFILIATE", "ａｆｆｉｌｉａｔｅ", "affiliaté", "affiliaté", "affilia̧te", "áffiliate", "𝐚𝐟𝐟𝐢𝐥𝐢𝐚𝐭𝐞", "🄐ffiliate", "affi liate", "Ǉaffiliate", "é affiliate", None]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in frame.select("text", contains_ci(F.col("text"), "affiliate").alias("found")).collect():
        expected = None if r["text"] is None else "affiliate" in unicodedata.normalize("NFKC", r["text"]).lower()
        assert r["found"] == expected, r["text"]


def test_a_source_counts_once_for_each_kind_of_visit(spark):
    schema = ("anonymous_id string, brand string, user_id string, utm_source string, user_email string, event string, "
              "timestamp_utc timestamp, is_non_email_source boolean, paid_digital string, revenue decimal(38,9)")
    at = dt.datetime(2024, 5, 1)
    rows = [  # made up for this test
        ("d", None, "u", "google", None, "login", at, True, "Google", None), ("d", None, None, "google", None, "login", at, True, None, None),
        ("d", None, "v", "news", None, "login", at, False, None, None), ("d", None, "v", None, None, "login", at, True, "Bing", None),
        ("d", None, None, "bing", None, "login", at, None, "Bing", None), (None, "x", None, None, None, None, None, None, None, None),
    ]
    got = {r["anonymous_id"]: (r["unq_users"], r["unq_att_noemail_source"], r["unq_att_paid_source"])
           for r in milestones(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"d": (2, 1, 2), None: (0, 0, 0)}
