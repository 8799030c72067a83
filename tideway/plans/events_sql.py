"""Plain-SQL statements (DuckDB dialect) of what the event jobs return, over the landed tables.

The test suite runs them on the same Parquet files as the Spark plans and
compares results; they are written independently of the DataFrame code.
"""

from __future__ import annotations

from tideway.functions.text import single_folds


def fold_sql(expr: str) -> str:
    """Width- and case-folded text, as the classifier compares tags."""
    wide, narrow = single_folds()
    narrow = narrow.replace("'", "''")
    return f"lower(translate({expr}, '{wide}', '{narrow}'))"


def _has(expr: str, *needles: str) -> str:
    return "(" + " or ".join(f"contains({fold_sql(expr)}, '{n.lower()}')" for n in needles) + ")"


def labels_sql(m: str, s: str, c: str) -> str:
    """The six UTM label columns as SQL select items."""
    ms = f"({m} || {s})"
    paid = (
        f"case when {_has(s, 'bing')} then 'Bing' when {_has(s, 'facebook', 'fb')} then 'Facebook' "
        f"when {_has(s, 'google', 'adwords')} then 'Google' end"
    )
    return f"""
      case when {m} is null or {s} is null or {_has(ms, 'organic')} then 'Organic'
           when {_has(ms, 'email')} then 'Email'
           when {_has(ms, 'referral', 'referrral')} then 'Referral'
           when {_has(ms, 'cpc')} or {_has(s, 'google')} then 'Paid Search'
           when {_has(ms, 'social', 'facebook', 'paidfb')} then 'Paid Social'
           when {_has(ms, 'display', 'adroll')} then 'Display'
           when {_has(ms, 'partner')} then 'Partner'
           when {_has(ms, 'performancemax')} then 'Performance Max'
           when {_has(ms, 'youtube')} then 'YouTube'
           when {_has(ms, 'affiliate')} then 'Affiliate'
           else 'Other' end as channel,
      case when {_has(s, 'bing')} then 'Bing' when {_has(s, 'facebook', 'fb')} then 'Facebook'
           when {_has(s, 'google', 'adwords')} then 'Google' when {_has(s, 'email')} then 'Sailthru'
           when {_has(s, 'organic')} or {s} = '<NA>' or {s} is null then 'Organic' else {s} end as source,
      {paid} as paid_digital,
      ({paid}) is not null as is_paid_digital,
      coalesce({s} is not null and lower({m}) <> 'email' and lower({s}) <> 'sailthru', false) as is_non_email_source,
      coalesce({m} = 'email' and (starts_with({c}, 'haul_') or starts_with({c}, 'ski_') or starts_with({c}, 'tote_')
           or starts_with({c}, 'camp_') or starts_with({c}, 'bag_') or starts_with({c}, 'school_')
           or starts_with({c}, 'free_') or {s} = 'SendGrid' or {_has(s, 'transactional')}
           or {_has(s, 'confirmationlink')}), false) as is_transaction_email"""


HOST_SQL = "case when contains(context_page_url, '://') then lower(regexp_extract(context_page_url, '://([^/?#:\\s]*)', 1)) end"
DOMAIN_SQL = f"case when contains(({HOST_SQL}), '.') then array_to_string(string_split(({HOST_SQL}), '.')[-2:], '.') end"
BRAND_SQL = f"""case ({DOMAIN_SQL}) when 'haulquokka.example' then 'Haul Quokka' when 'skipelican.example' then 'Ski Pelican'
  when 'toteheron.example' then 'Tote Heron' when 'campotter.example' then 'Camp Otter'
  when 'bagibis.example' then 'Bag Ibis' when 'schoolmarten.example' then 'School Marten'
  when 'playlynx.example' then 'Play Lynx' end"""
URL_SQL = ("replace(replace(split_part(context_page_tab_url, '.com', 1), 'https://', ''), 'www.', '') "
           "|| '.com' || context_page_path")

EVENT_DEDUP_LATEST = """
with rows as (
  select 'page_views' as table_name, id, loaded_at, anonymous_id, user_id, 'pageview' as event, "timestamp" from page_views
  union all
  select 'track_events', id, loaded_at, anonymous_id, user_id, event, "timestamp" from track_events
)
select table_name, id, loaded_at, anonymous_id, user_id, event, "timestamp",
       count(*) over (partition by table_name, id) as versions
from rows
qualify row_number() over (partition by table_name, id order by loaded_at desc) = 1
"""

PAGE_URL_PARTS = f"""
select distinct id, loaded_at, {DOMAIN_SQL} as domain, {BRAND_SQL} as brand, {URL_SQL} as url
from page_views
"""

UTM_CHANNEL_CLASSIFY = f"""
with rows as (
  select distinct 'page_views' as table_name, id, loaded_at, context_campaign_medium as m, context_campaign_source as s,
         context_campaign_name as c from page_views
  union
  select distinct 'track_events', id, loaded_at, context_campaign_medium, context_campaign_source, context_campaign_name
  from track_events
)
select table_name, id, loaded_at, {labels_sql('m', 's', 'c')}
from rows
"""

_CONFORMED = f"""
conformed as (
  select id, anonymous_id, context_session_id, "timestamp", loaded_at, 'pageview' as feed, 'pageview' as event, user_id,
         cast(null as decimal(38,9)) as revenue, cast(null as varchar) as user_email, referring_domain,
         context_campaign_medium as m, context_campaign_source as s, context_campaign_name as c,
         context_campaign_term as t, {DOMAIN_SQL} as domain, {BRAND_SQL} as brand, {URL_SQL} as url
  from page_views
  union all
  select id, anonymous_id, context_session_id, "timestamp", loaded_at,
         case event when 'purchase' then 'purchase' when 'generate_lead' then 'lead' else 'track' end,
         event,
         case when event = 'purchase' then coalesce(user_id, ecommerce_purchase_action_field_user_id) else user_id end,
         case when event = 'purchase' and regexp_full_match(ecommerce_purchase_action_field_revenue, ' *[+-]?[0-9]+(\\.[0-9]+)? *')
              then try_cast(trim(ecommerce_purchase_action_field_revenue) as decimal(38,9)) end,
         case when event = 'generate_lead' then user_email end,
         cast(null as varchar),
         case when event not in ('purchase', 'generate_lead') then context_campaign_medium end,
         case when event not in ('purchase', 'generate_lead') then context_campaign_source end,
         case when event not in ('purchase', 'generate_lead') then context_campaign_name end,
         case when event not in ('purchase', 'generate_lead') then context_campaign_term end,
         {DOMAIN_SQL}, {BRAND_SQL}, {URL_SQL}
  from track_events
  where event is not null and event <> 'select_service_level'
)"""

UNIFIED_CTE = f"""
{_CONFORMED},
latest as (
  select * from conformed qualify row_number() over (partition by feed, id order by loaded_at desc) = 1
),
unified as (
  select id, feed, loaded_at, "timestamp" as timestamp_utc,
         cast(timezone('America/New_York', "timestamp") as timestamp) as timestamp_nyc,
         context_session_id as session_id, domain, url, anonymous_id, user_id, event, revenue, user_email,
         referring_domain, m as utm_medium, s as utm_source, c as utm_campaign, t as utm_term, brand,
         {labels_sql('m', 's', 'c')}
  from latest
  where domain is not null and domain not in ('cabinrent.example', 'callcenter.example')
    and "timestamp" >= timestamptz '2024-04-09 00:00:00+00'
)"""

WEB_EVENTS_UNIFY = f"""
with {UNIFIED_CTE}
select id, feed, timestamp_utc, timestamp_nyc, session_id, domain, url, anonymous_id, user_id, event, revenue,
       user_email, referring_domain, utm_medium, utm_source, utm_campaign, utm_term, brand, channel, source,
       paid_digital, is_paid_digital, is_non_email_source, is_transaction_email
from unified
"""

EVENT_QUARANTINE = f"""
with rows as (
  select distinct 'page_views' as table_name, id, loaded_at, "timestamp", context_page_url, 'pageview' as event,
         cast(null as varchar) as rev from page_views
  union
  select distinct 'track_events', id, loaded_at, "timestamp", context_page_url, event,
         ecommerce_purchase_action_field_revenue from track_events
), checked as (
  select *, {DOMAIN_SQL} as domain from rows
)
select table_name, id, loaded_at, 'no_domain' as reason from checked where domain is null
union all
select table_name, id, loaded_at, 'blocked_domain' from checked where domain in ('cabinrent.example', 'callcenter.example')
union all
select table_name, id, loaded_at, 'before_tracking_start' from checked where "timestamp" < timestamptz '2024-04-09 00:00:00+00'
union all
select table_name, id, loaded_at, 'bad_revenue' from checked
 where event = 'purchase' and rev is not null and not regexp_full_match(rev, ' *[+-]?[0-9]+(\\.[0-9]+)? *')
union all
select table_name, id, loaded_at, 'no_event_name' from checked where table_name = 'track_events' and event is null
union all
select table_name, id, loaded_at, 'loaded_before_event' from checked where loaded_at < "timestamp"
"""

RECENT_LOADS_REFRESH = WEB_EVENTS_UNIFY.replace(
    "from page_views\n  union all", "from page_views where cast(loaded_at as date) between date '2024-12-21' and date '2024-12-31'\n  union all"
).replace(
    "where event is not null and event <> 'select_service_level'",
    "where event is not null and event <> 'select_service_level'\n    and cast(loaded_at as date) between date '2024-12-21' and date '2024-12-31'",
).replace(
    """select id, feed, timestamp_utc, timestamp_nyc, session_id, domain, url, anonymous_id, user_id, event, revenue,
       user_email, referring_domain, utm_medium, utm_source, utm_campaign, utm_term, brand, channel, source,
       paid_digital, is_paid_digital, is_non_email_source, is_transaction_email
from unified""",
    "select feed, id, loaded_at, timestamp_utc, brand, channel, event from unified",
)

WEB_SESSIONS = f"""with {UNIFIED_CTE},
ranked as (
  select *, row_number() over (partition by anonymous_id, session_id order by timestamp_utc, id, feed) as place,
         row_number() over (partition by anonymous_id, session_id order by timestamp_utc desc, id desc, feed desc) as from_end
  from unified where session_id is not null
)
select anonymous_id, session_id, max(brand) filter (place = 1), max(channel) filter (place = 1), max(source) filter (place = 1),
       max(url) filter (place = 1), max(url) filter (from_end = 1), min(timestamp_utc), max(timestamp_utc), count(*),
       count(*) filter (feed = 'pageview'), count(*) filter (event = 'sign_up') > 0,
       count(*) filter (event = 'begin_checkout') > 0, count(*) filter (event = 'purchase') > 0, sum(revenue)
from ranked group by anonymous_id, session_id"""
