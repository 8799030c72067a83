"""Partner attribution of revenue lines: club pros, travel agents, microsites and referrals.

Club resolution never pairs every line with every club of its user (one
fleet account holds many clubs): lines look up a per-user club summary and
two exact (user, club) matches on their facility ids, all equi-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideway.config import NON_REFERRAL_TEXTS
from tideway.functions.text import NA
from tideway.operators.joins import join_known
from tideway.plans.finance import flag_first_transaction
from tideway.sources.tables import read_source

CLUB_COLUMNS = ("club_id", "club_name", "reporting_account_type", "pro_name", "facility_type")
REFERRAL_COLUMNS = ("travel_network", "travel_company", "agent_name", "travel_referral", "travel_referral_info",
                    "travel_referral_cleanup_flag")
PARTNER_LEDGER_COLUMNS = (
    "internal_transaction_id", "transaction_financial_date", "financial_month", "user_id", "brand", "price_cents",
    "club_id", "pro_name", "is_travel_agent", "micro_site", "micro_site_subdomain", "travel_network",
    "travel_referral_info", "travel_referral_cleanup_flag", "first_transaction_date", "is_first_transaction",
    "b2b_revenue_attribution",
)


def eligible_clubs(clubs: DataFrame) -> DataFrame:
    """Clubs with a known reporting brand, a pro (`no_pro` exactly false) and a real pro account."""
    return clubs.where(
        F.col("reporting_brand_name").isNotNull()
        & F.col("no_pro").eqNullSafe(False)
        & F.col("user_id").isNotNull()
        & (F.col("user_id") != NA)
    ).select("club_id", F.col("name").alias("club_name"), "reporting_account_type", "pro_name", "facility_type",
             "user_id")


def multi_club_users(ledger: DataFrame, clubs: DataFrame) -> DataFrame:
    """Ledger users tied to more than one eligible club, with their greatest club id."""
    users = ledger.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    pairs = eligible_clubs(clubs).join(users, "user_id", "left_semi")
    return pairs.groupBy("user_id").agg(
        F.count_distinct("club_id").alias("clubs"), F.max("club_id").alias("max_club_id")
    ).where(F.col("clubs") > 1)


def resolve_clubs(ledger: DataFrame, clubs: DataFrame, legacy: bool = False) -> DataFrame:
    """Each distinct ledger line with the club of its club-pro user (NULL club columns when none).

    A user with one eligible club gets it; a user with several gets the club
    at the line's origin facility, else at its destination facility, else
    the greatest club id. `legacy=True` reproduces the earlier rule instead
    (see `resolve_clubs_legacy`).
    """
    if legacy:
        return resolve_clubs_legacy(ledger, clubs)
    # copies are found by the whole line as one value, which takes about half the time of 65 grouping columns
    lines = ledger.select(F.struct(*ledger.columns).alias("_line")).distinct().select("_line.*")
    eligible = eligible_clubs(clubs)
    summary = eligible.groupBy(F.col("user_id").alias("_su")).agg(
        F.count_distinct("club_id").alias("_n"), F.max("club_id").alias("_max")
    )
    by_user_club = eligible.select(F.col("user_id").alias("_mu"), F.col("club_id").alias("_mc"))
    o = by_user_club.withColumnsRenamed({"_mu": "_ou", "_mc": "_oc"})
    d = by_user_club.withColumnsRenamed({"_mu": "_du", "_mc": "_dc"})
    # Only the distinct (user, origin, destination) keys of club users take part; whole lines are joined once.
    trips = ledger.select(
        F.col("user_id").alias("_tu"), F.col("origination_facility_id").alias("_to"),
        F.col("destination_facility_id").alias("_td"),
    ).join(summary, F.col("_tu") == F.col("_su")).distinct()
    trips = trips.join(o, (F.col("_tu") == F.col("_ou")) & (F.col("_to") == F.col("_oc")), "left")
    trips = trips.join(d, (F.col("_tu") == F.col("_du")) & (F.col("_td") == F.col("_dc")), "left")
    chosen = F.when(F.col("_n") == 1, F.col("_max")).otherwise(F.coalesce("_oc", "_dc", "_max"))
    info = eligible.drop("user_id").withColumnRenamed("club_id", "_cid")
    resolved = trips.withColumn("_club", chosen).join(info, F.col("_club") == F.col("_cid")).select(
        _trip_key("_tu", "_to", "_td").alias("_trip"), *info.columns
    )
    trip = F.when(F.col("user_id").isNotNull(), _trip_key("user_id", "origination_facility_id", "destination_facility_id"))
    joined = join_known(lines, resolved, trip, "_trip", spread="internal_transaction_id")
    return joined.withColumn("club_id", F.col("_cid")).drop("_trip", "_cid")


def _trip_key(user: str, origin: str, destination: str) -> Column:
    """User and both facilities as one text, in which NULL facilities are equal."""
    return F.to_json(F.array(*[F.col(c).cast("string") for c in (user, origin, destination)]))


def resolve_clubs_legacy(ledger: DataFrame, clubs: DataFrame) -> DataFrame:
    """The earlier club rule, which can emit a line more than once or drop it.

    For a user with several clubs it emitted the line once for each club at
    either facility, plus once for the greatest club id unless both
    facilities equal it (a NULL facility on both ends drops that copy); and
    once any multi-club user existed, lines without a user were dropped.
    Built from the same per-user summary and exact (user, club) lookups as
    the fixed rule, so no line is ever paired with every club of its user.
    """
    lines = ledger.distinct()
    eligible = eligible_clubs(clubs)
    info = eligible.withColumnRenamed("user_id", "_cu")
    summary = eligible.groupBy(F.col("user_id").alias("_su")).agg(
        F.count_distinct("club_id").alias("_n"), F.max("club_id").alias("_max")
    )
    j = lines.join(summary, lines["user_id"] == summary["_su"], "left")
    club_cols = [c for c in info.columns if c != "_cu"]

    def with_club(rows: DataFrame, club: str) -> DataFrame:
        picked = info.drop("_cu").withColumnRenamed("club_id", "_cid")
        return rows.join(picked, rows[club] == picked["_cid"], "left").withColumn("club_id", F.col("_cid")).drop("_cid")

    any_multi = summary.where(F.col("_n") > 1).limit(1).count() > 0
    single = j.where(F.col("_n").isNull() | (F.col("_n") == 1))
    if any_multi:
        single = single.where(F.col("user_id").isNotNull())
    single = with_club(single.withColumn("_club", F.when(F.col("_n") == 1, F.col("_max"))), "_club")

    multi = j.where(F.col("_n") > 1)
    by_user = info.select(F.col("_cu").alias("_mu"), F.col("club_id").alias("_mc"))
    at_origin = multi.join(by_user, (multi["user_id"] == by_user["_mu"]) & (multi["origination_facility_id"] == by_user["_mc"]))
    at_dest = multi.join(by_user, (multi["user_id"] == by_user["_mu"]) & (multi["destination_facility_id"] == by_user["_mc"])).where(
        ~F.col("_mc").eqNullSafe(F.col("origination_facility_id"))
    )
    at_facility = at_origin.unionByName(at_dest).withColumn("_club", F.col("_mc")).drop("_mu", "_mc")
    max_copy = multi.where(
        (F.col("_max") != F.col("origination_facility_id")) | (F.col("_max") != F.col("destination_facility_id"))
    ).withColumn("_club", F.col("_max"))
    picked = with_club(at_facility.unionByName(max_copy), "_club")
    out = single.unionByName(picked)
    return out.drop("_su", "_n", "_max", "_club").select(*lines.columns, *club_cols)


def referral_fields() -> dict[str, Column]:
    """Normalized referral fields, a display label and a real-referral flag, all read from the raw text.

    A row without any referral text is labelled 'None' with flag 0.
    """
    net, comp, agent = F.col("travel_network"), F.col("travel_company"), F.col("agent_name")

    def filled(c: Column) -> Column:
        return F.length(F.trim(c)) > 0

    def real(c: Column) -> Column:
        return filled(c) & ~F.lower(F.trim(c)).isin(*NON_REFERRAL_TEXTS)

    info = (
        F.when(filled(net) & (F.lower(F.trim(net)) != "none"), F.concat(F.lit("Travel Network: "), net))
        .when(filled(comp), F.concat(F.lit("Travel Company: "), comp))
        .when(filled(agent), F.concat(F.lit("Agent Name: "), agent))
        .otherwise(F.lit("None"))
    )
    flag = F.when(real(net) | real(comp) | real(agent), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    any_text = (comp != "") | (net != "") | (agent != "") | (net != "None")
    return {
        "travel_network": F.when((net == "") | (net == "None"), F.lit(None).cast("string")).otherwise(net),
        "travel_company": F.when(comp == "", F.lit(None).cast("string")).otherwise(comp),
        "agent_name": F.when(agent == "", F.lit(None).cast("string")).otherwise(agent),
        "travel_referral": F.when(any_text, F.lit(True)),
        "travel_referral_info": info,
        "travel_referral_cleanup_flag": flag,
    }


def clean_referrals(referrals: DataFrame) -> DataFrame:
    """Every referral with its cleaned fields."""
    return referrals.select("order_id", *[c.alias(name) for name, c in referral_fields().items()])


def partner_label(pro_name: Column, is_travel_agent: Column, micro_site: Column, cleanup_flag: Column) -> Column:
    """The partner behind a revenue line: Club Pro, Travel Agent, Microsite, Travel Referral or NULL."""
    return (
        F.when(pro_name.isNotNull(), F.lit("Club Pro"))
        .when(is_travel_agent.eqNullSafe(True), F.lit("Travel Agent"))
        .when(micro_site.isNotNull(), F.lit("Microsite"))
        .when(cleanup_flag == 1, F.lit("Travel Referral"))
    )


def partner_ledger(ledger: DataFrame, clubs: DataFrame, users: DataFrame, sites: DataFrame,
                   referrals: DataFrame) -> DataFrame:
    """The clean ledger with club, agent, microsite and referral partner of every line (all columns)."""
    rows = resolve_clubs(ledger, clubs)
    agents = users.where(F.col("segment_user_profile_is_travel_agent").eqNullSafe(True)).select(
        F.col("_id").alias("_agent"), F.lit(True).alias("is_travel_agent")
    )
    rows = join_known(rows, agents, F.col("user_id"), "_agent", spread="internal_transaction_id").drop("_agent")
    s = sites.select(F.col("_id").alias("_site"), F.col("name").alias("micro_site"),
                     F.col("sub_domain").alias("micro_site_subdomain"))
    rows = join_known(rows, s, F.col("micro_site_id"), "_site", spread="internal_transaction_id").drop("_site")
    r = referrals.select(F.col("order_id").alias("_ref_order"), "travel_network", "travel_company", "agent_name")
    rows = rows.join(r, rows["internal_order_id"] == r["_ref_order"], "left").drop("_ref_order")
    rows = rows.withColumns(referral_fields())  # after the join, so that lines without a referral are labelled too
    rows = flag_first_transaction(rows)
    return rows.withColumns({
        "financial_month": F.trunc("transaction_financial_date", "month"),
        "b2b_revenue_attribution": partner_label(F.col("pro_name"), F.col("is_travel_agent"), F.col("micro_site"),
                                                 F.col("travel_referral_cleanup_flag")),
    })


def partner_revenue(rows: DataFrame) -> DataFrame:
    """Revenue, lines and orders per brand, partner label and financial month of the partner ledger."""
    return rows.groupBy(
        "brand", F.coalesce(F.col("b2b_revenue_attribution"), F.lit("Direct")).alias("partner"), "financial_month"
    ).agg(
        (F.sum("price_cents") / 100).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.count(F.when(F.col("is_first_transaction"), 1)).alias("first_transaction_lines"),
    )


def statements(rows: DataFrame) -> DataFrame:
    """Monthly orders, sales and refunds behind every single partner, with the year's net revenue so far.

    A line counts once per partner, also where several referrals repeat it; if
    these name different partners, it counts for each.
    """
    label, state = F.col("b2b_revenue_attribution"), F.col("transaction_reporting_state")
    partner = (
        F.when(label == "Club Pro", F.col("club_id")).when(label == "Travel Agent", F.col("user_id"))
        .when(label == "Microsite", F.col("micro_site_id")).otherwise(F.col("travel_referral_info"))
    )
    lines = rows.where(label.isNotNull() & state.isin("enqueued", "cancelled")).select(
        label.alias("partner_type"), partner.alias("partner"), "brand", F.col("financial_month").alias("month"),
        "internal_transaction_id", "order_id", "price_cents", (state == "enqueued").alias("sold"),
    ).distinct()

    def cents(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("price_cents"))), F.lit(0))

    months = lines.groupBy("partner_type", "partner", "brand", "month").agg(
        F.count_distinct(F.when(F.col("sold"), F.col("order_id"))).alias("orders"),
        cents(F.col("sold")).alias("sales"), cents(~F.col("sold")).alias("refunds"),
    )
    so_far = Window.partitionBy("partner_type", "partner", "brand", F.year("month")).orderBy("month")  # twelve rows at most
    return months.select(
        "partner_type", "partner", "brand", "month", "orders", (F.col("sales") / 100).alias("sales"),
        (F.col("refunds") / 100).alias("refunds"),
        (F.sum(F.col("sales") + F.col("refunds")).over(so_far) / 100).alias("net_year_to_date"),
    )


# ---- jobs over a landing folder -------------------------------------------------------------


def _ledger(spark, sf_dir):
    from tideway.plans.ledger import ledger_normalize

    return ledger_normalize(spark, sf_dir)


def _partner_rows(spark, sf_dir) -> DataFrame:
    return partner_ledger(
        _ledger(spark, sf_dir), read_source(spark, sf_dir, "clubs"), read_source(spark, sf_dir, "app_users"),
        read_source(spark, sf_dir, "micro_sites"), read_source(spark, sf_dir, "travel_referrals"),
    )


def multi_club_users_job(spark, sf_dir: str) -> DataFrame:
    """Club pros tied to several clubs."""
    return multi_club_users(_ledger(spark, sf_dir), read_source(spark, sf_dir, "clubs"))


def club_resolution(spark, sf_dir: str) -> DataFrame:
    """The resolved club of every distinct ledger line."""
    return resolve_clubs(_ledger(spark, sf_dir), read_source(spark, sf_dir, "clubs")).select(
        "internal_transaction_id", "user_id", *CLUB_COLUMNS
    )


def referral_cleanup(spark, sf_dir: str) -> DataFrame:
    """Cleaned travel referrals."""
    return clean_referrals(read_source(spark, sf_dir, "travel_referrals"))


def partner_label_job(spark, sf_dir: str) -> DataFrame:
    """The partner label of every partner-ledger line."""
    return _partner_rows(spark, sf_dir).select("internal_transaction_id", "internal_order_id", "b2b_revenue_attribution")


def partner_revenue_monthly(spark, sf_dir: str) -> DataFrame:
    """Monthly revenue by partner behind the line."""
    return partner_revenue(_partner_rows(spark, sf_dir))


def partner_ledger_job(spark, sf_dir: str) -> DataFrame:
    """The partner ledger's published key columns."""
    return _partner_rows(spark, sf_dir).select(*PARTNER_LEDGER_COLUMNS)


def partner_statements(spark, sf_dir: str) -> DataFrame:
    """Monthly statement of every partner."""
    return statements(_partner_rows(spark, sf_dir))
