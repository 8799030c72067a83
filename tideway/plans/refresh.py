"""The daily rebuild: every published table, in data-dependency order, resumable.

Each step builds one table from the landed sources and from tables published
earlier in the same run (read back from storage, which also cuts lineage) and
publishes it as Parquet in a folder of this run. A run stopped midway resumes
at the first table that it has not completed; a failing step raises at once
and leaves earlier tables published and later ones untouched. Where a catalog
database is named, a view of each table there is switched to the new data.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tideway.config import Settings
from tideway.plans import attribution, campaigns, finance, journeys, ledger, parcels, partners, shipments, spend, travelers, users
from tideway.plans.events import quarantine, unify_events
from tideway.sources.sinks import publish, published_at, read_published
from tideway.sources.tables import read_source

PUBLISHED = (
    "ledger_normalize", "partner_ledger", "web_events_unify", "ad_spend_daily", "prospect_attribution",
    "campaign_funnel", "campaign_report", "adgroup_daily_spend", "term_funnel", "adgroup_report",
    "user_home_city", "user_home_state", "user_home_zip", "user_value", "finance_report",
)

# Tables rebuilt on request rather than every day.
ADHOC = ("prospect_attribution_term", "shipment_facts", "traveler_value_by_partner", "purchaser_value",
         "traveler_value", "web_sessions", "carrier_refund_claims", "order_billing_reconciliation", "partner_statements",
         "campaign_revenue_outlook")

# Tables published under a second name as well.
COPIES = {"ad_spend_daily": "ad_spend", "user_value": "user_ltv"}
REPORT = "refresh_report"
PARTITIONS = {"ledger_normalize": ["financial_month"], "partner_ledger": ["financial_month"],
              "carrier_refund_claims": ["carrier_id"]}


class DailyRefresh:
    """One run of the daily rebuild, writing under `out_base`, with views in the catalog database `database` if given."""

    def __init__(self, spark: SparkSession, sources_root: str, out_base: str, settings: Settings, run_key: str,
                 database: str | None = None):
        self.spark = spark
        self.src = sources_root
        self.out = out_base.rstrip("/")
        self.settings = settings
        self.run_key = run_key
        self.database = database
        self.rows_written: dict[str, int] = {}

    def source(self, name: str) -> DataFrame:
        return read_source(self.spark, self.src, name)

    def own(self, name: str) -> DataFrame | None:
        """What this run has built of a table, or None; earlier and later runs do not count."""
        return read_published(self.spark, f"{self.out}/{name}", self.run_key)

    def table(self, name: str) -> DataFrame:
        """A published table, as this run has built it, else as the newest run has."""
        df = self.own(name)
        if df is None:
            df = read_published(self.spark, f"{self.out}/{name}")
        if df is None:
            raise RuntimeError(f"{name} has not been published")
        return df

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a table, point its view to it, and continue from the written copy."""
        self.rows_written[name] = publish(df, f"{self.out}/{name}", self.run_key, PARTITIONS.get(name))
        if self.database:
            folder = published_at(self.spark, f"{self.out}/{name}", self.run_key)
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.{name} AS SELECT * FROM parquet.`{folder}`")
        return self.own(name)

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write an intermediate table and continue from the written copy."""
        publish(df, f"{self.out}/_staging/{name}", self.run_key)
        return self.own(f"_staging/{name}")

    def shared(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """An intermediate table that several tables of this run read; the first one writes it."""
        staged = self.own(f"_staging/{name}")
        return self.stage(name, build()) if staged is None else staged

    # ---- builders, one per published table -------------------------------------------------

    def ledger_normalize(self) -> DataFrame:
        from pyspark.sql import functions as F

        # findings are kept for review and never block the run
        self.stage("ledger_validation", finance.ledger_findings(self.source("ledger_lines")))
        clean = ledger.normalize_ledger(self.source("ledger_lines"))
        return clean.withColumn("financial_month", F.trunc("transaction_financial_date", "month"))

    def partner_ledger(self) -> DataFrame:
        return partners.partner_ledger(self._clean(), self.source("clubs"), self.source("app_users"),
                                       self.source("micro_sites"), self.source("travel_referrals"))

    def web_events_unify(self) -> DataFrame:
        pages, tracks = self.source("page_views"), self.source("track_events")
        set_aside = self.stage("event_quarantine", quarantine(pages, tracks, self.settings))
        self.stage("event_quarantine_counts", set_aside.groupBy("reason").count())
        return unify_events(pages, tracks, self.settings)

    def ad_spend_daily(self) -> DataFrame:
        google, platforms = self.source("google_campaign_daily"), self.source("platform_spend_daily")
        return spend.ad_spend(google, platforms, self.settings.as_of_date, materialize=self.stage)

    def _prospects(self, variant: str) -> DataFrame:
        events = self.own("web_events_unify")  # the full history, whatever a refresh of recent loads has published since
        if events is None:
            events = self.stage("web_events_unify", self.web_events_unify())
        users_df, raw = self.source("app_users"), self.source("ledger_lines")
        suffix = "_term" if variant == "term" else ""
        # the same for both variants
        visits = self.shared("visitor_milestones", lambda: attribution.milestones(events))
        daily = self.shared("daily_touches", lambda: attribution.daily_touches(events))
        ident = self.stage(f"visitor_identity{suffix}", attribution.identify(visits, users_df, variant))
        touched = self.stage(f"first_touch{suffix}", attribution.first_touches(ident, events, daily))
        rows = touched.select(*attribution.VISITOR_COLUMNS)
        if variant != "term":
            backfill = self.stage("missing_user_backfill", attribution.backfill_missing_users(users_df, ident, self.settings))
            rows = rows.unionByName(backfill.select(*attribution.VISITOR_COLUMNS))
        merged = self.stage(f"device_merge{suffix}", attribution.merge_devices(rows))
        return attribution.with_prospect_ltv(merged, raw, self.settings).select(*attribution.PROSPECT_COLUMNS)

    def prospect_attribution(self) -> DataFrame:
        return self._prospects("default")

    def campaign_funnel(self) -> DataFrame:
        return campaigns.funnel(self.table("prospect_attribution"), campaigns.CAMPAIGN_KEYS)

    def campaign_report(self) -> DataFrame:
        return campaigns.campaign_report(self.table("ad_spend_daily"), self.table("campaign_funnel"), self.settings)

    def adgroup_daily_spend(self) -> DataFrame:
        return spend.adgroup_spend(self.source("google_campaign_daily"), self.source("google_ad_group_daily"),
                                   self.settings.as_of_date)

    def term_funnel(self) -> DataFrame:
        return campaigns.funnel(self.publish("prospect_attribution_term", self._prospects("term")), campaigns.TERM_KEYS)

    def adgroup_report(self) -> DataFrame:
        return campaigns.adgroup_report(self.table("adgroup_daily_spend"), self.table("term_funnel"), self.settings)

    def _homes(self) -> DataFrame:
        """Every shipper's home city, state and zip code: a shipper has counts at all levels or at none."""
        def build() -> DataFrame:
            counts = self.shared("location_counts", lambda: shipments.location_counts(self.source("v5_shipments")))
            return shipments.home_locations(counts)

        return self.shared("home_locations", build)

    def user_home_city(self) -> DataFrame:
        return self._homes().select("user_id", shipments.HOME_COLUMNS["city"])

    def user_home_state(self) -> DataFrame:
        return self._homes().select("user_id", shipments.HOME_COLUMNS["state"])

    def user_home_zip(self) -> DataFrame:
        return self._homes().select("user_id", shipments.HOME_COLUMNS["zip"])

    def user_value(self) -> DataFrame:
        return users.user_value_rows(self.source("app_users"), self.source("ledger_lines"), self._homes(), self.settings)

    def finance_report(self) -> DataFrame:
        return finance.finance_metrics_by_bases(self.table("ledger_normalize"))

    # ---- ad-hoc tables -------------------------------------------------------------------

    def prospect_attribution_term(self) -> DataFrame:
        return self._prospects("term")

    def shipment_facts(self) -> DataFrame:
        return shipments.flatten_shipments(self.source("v5_shipments"))

    def web_sessions(self) -> DataFrame:
        events = read_published(self.spark, f"{self.out}/web_events_unify")
        return journeys.visits(self.web_events_unify() if events is None else events)

    def carrier_refund_claims(self) -> DataFrame:
        return parcels.refund_claims(self.shipment_facts(), self.source("ledger_lines"))

    def order_billing_reconciliation(self) -> DataFrame:
        return parcels.billing_gaps(self.shipment_facts(), self.source("ledger_lines"))

    def _clean(self) -> DataFrame:
        published = read_published(self.spark, f"{self.out}/ledger_normalize")
        if published is not None:
            return published.drop("financial_month")
        return ledger.normalize_ledger(self.source("ledger_lines"))

    def purchaser_value(self) -> DataFrame:
        return travelers.purchaser_summary(self._clean())

    def traveler_value(self) -> DataFrame:
        return travelers.traveler_values(self._clean(), self.source("person_links"), self.settings)

    def _partner_rows(self) -> DataFrame:
        rows = read_published(self.spark, f"{self.out}/partner_ledger")
        return self.partner_ledger() if rows is None else rows

    def partner_statements(self) -> DataFrame:
        return partners.statements(self._partner_rows())

    def campaign_revenue_outlook(self) -> DataFrame:
        rows = read_published(self.spark, f"{self.out}/prospect_attribution")
        return campaigns.revenue_outlook(self.prospect_attribution() if rows is None else rows)

    def traveler_value_by_partner(self) -> DataFrame:
        return travelers.traveler_values_by_partner(self._partner_rows(), self.source("person_links"), self.settings,
                                                    materialize=lambda df: self.stage("person_lines", df))

    def refresh_recent_events(self, days: int = 10) -> None:
        """Republish the unified events from only the last `days` load days (a cheaper daily refresh).

        They count as a run of their own, so that this run goes on with the full history.
        """
        from tideway.plans.events import loads_between

        end = self.settings.as_of_date
        start = end - dt.timedelta(days=days)
        pages = loads_between(self.source("page_views"), start, end)
        tracks = loads_between(self.source("track_events"), start, end)
        publish(unify_events(pages, tracks, self.settings), f"{self.out}/web_events_unify", f"{self.run_key}-recent")

    # ---- the run -----------------------------------------------------------------------------

    def run(self, tables: tuple[str, ...] = PUBLISHED, stop_after: str | None = None) -> list[tuple[str, int]]:
        """Build and publish, in order, every table that this run has not completed yet; report them."""
        for name in tables:
            rows = self.own(name)
            if rows is None:
                builder: Callable[[], DataFrame] = getattr(self, name)
                rows = self.publish(name, builder())
            if name in COPIES and self.own(COPIES[name]) is None:
                self.publish(COPIES[name], rows)
            if name == stop_after:
                break
        return self.report(tables)

    def report(self, tables: tuple[str, ...] = PUBLISHED) -> list[tuple[str, int]]:
        """Row count of each table that this run has completed; only those written before a restart are read for it."""
        built = ((name, self.own(name)) for name in tables)
        return [(name, self.rows_written[name] if name in self.rows_written else rows.count()) for name, rows in built if rows is not None]


def code_fingerprint() -> str:
    """Digest of the library's source files, so a changed job never resumes a run of the old code."""
    digest = hashlib.sha1()
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as f:
                    digest.update(name.encode() + f.read())
    return digest.hexdigest()[:12]


def run_key(sources_root: str, as_of: dt.datetime) -> str:
    """Stable id of a run: the same sources, clock and code resume the same run."""
    place = sources_root if "://" in sources_root else os.path.abspath(sources_root)
    text = f"{place}|{as_of.isoformat()}|{code_fingerprint()}"
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def daily_refresh(spark, sf_dir: str, out_base: str | None = None, settings: Settings | None = None,
                  database: str | None = None) -> DataFrame:
    """Run the daily rebuild and report each published table's row count.

    An unfinished run over the same sources, clock and code is resumed; after
    a finished one, which has published its report, every table is built anew.
    """
    from tideway.session import checkpoint_dir

    settings = settings or Settings()
    key = run_key(sf_dir, settings.as_of)
    base = out_base or f"{checkpoint_dir(spark)}/daily-refresh-{key}"
    attempt = 0
    while (job := DailyRefresh(spark, sf_dir, base, settings, f"{key}-{attempt}", database)).own(REPORT) is not None:
        attempt += 1
    return job.publish(REPORT, spark.createDataFrame(job.run(), "table_name string, rows_count bigint"))
