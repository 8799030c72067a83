"""Plain-SQL statements (DuckDB dialect) of the attribution stages, over the landed tables.

Written as one chain of common table expressions per variant, independent
of the DataFrame code, for the test suite to compare against.
"""

from __future__ import annotations

from tideway.plans.events_sql import UNIFIED_CTE

_BRAND_BY_CODE = """case registration_domain when 'haulquokka' then 'Haul Quokka' when 'skipelican' then 'Ski Pelican'
  when 'toteheron' then 'Tote Heron' when 'campotter' then 'Camp Otter' when 'bagibis' then 'Bag Ibis'
  when 'schoolmarten' then 'School Marten' when 'playlynx' then 'Play Lynx' end"""

_MILESTONES = """
milestones as (
  select anonymous_id, brand, count(distinct user_id) as unq_users, min(user_id) as user_id,
         count(distinct case when is_non_email_source then utm_source end) as unq_att_noemail_source,
         count(distinct case when paid_digital is not null then utm_source end) as unq_att_paid_source,
         min(timestamp_utc) as first_event_at,
         min(case when event = 'login' then timestamp_utc end) as first_login_at,
         min(case when user_id is not null then timestamp_utc end) as first_user_id_at,
         min(case when event = 'sign_up' then timestamp_utc end) as first_sign_up_at,
         min(case when event = 'generate_lead' then timestamp_utc end) as first_generate_lead_at,
         min(case when event in ('quick_quote', 'pricing_page_quote') then timestamp_utc end) as first_quote_at,
         min(case when event = 'start_shipping' then timestamp_utc end) as first_start_shipping_at,
         min(case when event = 'begin_checkout' then timestamp_utc end) as first_begin_checkout_at,
         min(case when event = 'purchase' then timestamp_utc end) as first_purchase_at,
         min(user_email) as user_email, sum(revenue) as total_rs_revenue
  from unified group by anonymous_id, brand
)"""

_MILESTONE_LIST = """first_event_at, first_login_at, first_user_id_at, first_sign_up_at, first_generate_lead_at, first_quote_at,
  first_start_shipping_at, first_begin_checkout_at, first_purchase_at"""


def _identity(variant: str) -> str:
    if variant == "term":
        conversion = "case when created is not null then 'cookie_conversion' else 'no_conversion' end"
        lifecycle = ("case when created is null then 'prospect' "
                     "when m_first_event_at <= created then 'user-created-post-rudder' end")
    else:
        conversion = "case when own_user_id is not null then 'cookie' when e_id is not null then 'email' else 'none' end"
        lifecycle = ("case when linked_user is null then 'prospect' "
                     "when m_first_event_at <= created then 'user-created-post-rudder' end")
    return f"""
linked as (
  select m.*, m.user_id as own_user_id, m.first_event_at as m_first_event_at, e._id as e_id,
         coalesce(m.user_id, e._id) as linked_user,
         coalesce(c.created_at, e.created_at) as created,
         coalesce(c.registration_domain, e.registration_domain) as reg,
         coalesce(c.segment_user_profile_is_admin, e.segment_user_profile_is_admin) as adm,
         coalesce(c.segment_user_profile_is_pro, e.segment_user_profile_is_pro) as pro,
         coalesce(m.first_user_id_at, e.created_at) as fuid
  from milestones m
  left join app_users c on m.user_id = c._id
  left join app_users e on m.brand is not null and m.user_email = e.email
),
identity as (
  select anonymous_id, brand, unq_users, linked_user as user_id, created as user_created_at, user_email,
         reg as registration_domain, adm as is_admin, pro as is_pro, unq_att_noemail_source, unq_att_paid_source,
         first_event_at, first_login_at, fuid as first_user_id_at, first_sign_up_at, first_generate_lead_at,
         first_quote_at, first_start_shipping_at, first_begin_checkout_at, first_purchase_at, total_rs_revenue,
         {conversion} as user_conversion_type, {lifecycle} as user_type
  from linked
  where ({lifecycle}) is not null
)"""


_TOUCH = """
visitors as (
  select *, row_number() over () as rid, case when user_type = 'user-created-post-rudder' then cast(first_event_at as date) end as lo,
         case when user_type = 'user-created-post-rudder' then cast(user_created_at as date) end as hi
  from identity where brand is not null
),
best as (
  select v.rid, t.timestamp_utc as t_at, t.channel as t_channel, t.source as t_source, t.utm_medium as t_medium,
         t.utm_source as t_src, t.utm_campaign as t_campaign, t.utm_term as t_term, t.url as t_url
  from visitors v join unified t
    on t.anonymous_id = v.anonymous_id and t.is_non_email_source
   and (v.lo is null or cast(t.timestamp_utc as date) >= v.lo) and (v.hi is null or cast(t.timestamp_utc as date) <= v.hi)
  qualify row_number() over (partition by v.rid order by t.timestamp_utc, t.id, t.channel nulls first,
      t.source nulls first, t.utm_medium nulls first, t.utm_source nulls first, t.utm_campaign nulls first,
      t.utm_term nulls first, t.url nulls first) = 1
),
touched as (
  select v.* exclude (rid, lo, hi),
         case when b.rid is not null then b.t_at else v.first_event_at end as attribution_at,
         case when b.rid is not null then b.t_channel else 'Organic' end as channel,
         case when b.rid is not null then b.t_source else 'Organic' end as source,
         b.t_medium as utm_medium, b.t_src as utm_source, b.t_campaign as utm_campaign, b.t_term as utm_term,
         b.t_url as landing_page
  from visitors v left join best b on b.rid = v.rid
)"""

_VISITOR_COLS = """anonymous_id, brand, user_id, unq_users, user_created_at, user_email, registration_domain, is_admin, is_pro,
  unq_att_noemail_source, unq_att_paid_source, first_event_at, first_login_at, first_user_id_at, first_sign_up_at,
  first_generate_lead_at, first_quote_at, first_start_shipping_at, first_begin_checkout_at, first_purchase_at,
  total_rs_revenue, user_conversion_type, user_type, attribution_at, channel, source, utm_medium, utm_source,
  utm_campaign, utm_term, landing_page"""

_BACKFILL = f"""
backfill as (
  select 'mongo_user_backfill' as anonymous_id, {_BRAND_BY_CODE} as brand, _id as user_id, cast(1 as bigint) as unq_users,
         created_at as user_created_at, email as user_email, registration_domain,
         segment_user_profile_is_admin as is_admin, segment_user_profile_is_pro as is_pro,
         cast(0 as bigint) as unq_att_noemail_source, cast(0 as bigint) as unq_att_paid_source,
         cast(null as timestamptz) as first_event_at, cast(null as timestamptz) as first_login_at,
         cast(null as timestamptz) as first_user_id_at, cast(null as timestamptz) as first_sign_up_at,
         cast(null as timestamptz) as first_generate_lead_at, cast(null as timestamptz) as first_quote_at,
         cast(null as timestamptz) as first_start_shipping_at, cast(null as timestamptz) as first_begin_checkout_at,
         cast(null as timestamptz) as first_purchase_at, cast(null as decimal(38,9)) as total_rs_revenue,
         'mongo_backfill' as user_conversion_type, 'user-created-post-rudder' as user_type, created_at as attribution_at,
         'Organic' as channel, 'Organic' as source, 'Organic' as utm_medium, 'Organic' as utm_source,
         cast(null as varchar) as utm_campaign, cast(null as varchar) as utm_term, cast(null as varchar) as landing_page
  from app_users
  where created_at >= timestamptz '2024-04-09 00:00:00+00'
    and _id not in (select user_id from identity where brand is not null and user_id is not null)
)"""

_OTHER_COLS = ["anonymous_id", "user_email", "unq_att_noemail_source", "unq_att_paid_source", "first_event_at",
               "first_login_at", "first_user_id_at", "first_sign_up_at", "first_generate_lead_at", "first_quote_at",
               "first_start_shipping_at", "first_begin_checkout_at", "first_purchase_at", "total_rs_revenue",
               "user_conversion_type", "user_type", "attribution_at", "channel", "source", "utm_medium", "utm_source",
               "utm_campaign", "utm_term", "landing_page"]

_MERGE = f"""
linked_rows as (select * from all_rows where user_id is not null),
e as (
  select * from linked_rows
  qualify row_number() over (partition by brand, user_id order by first_event_at asc nulls first, anonymous_id) = 1
),
p as (
  select * from linked_rows where source is distinct from 'Organic'
  qualify row_number() over (partition by brand, user_id order by first_event_at asc nulls first, anonymous_id) = 1
),
merged as (
  select e.brand, e.user_id, e.user_created_at, e.registration_domain, e.is_admin, e.is_pro, cast(1 as bigint) as unq_users,
         {", ".join(f"coalesce(p.{c}, e.{c}) as {c}" for c in _OTHER_COLS)}
  from e left join p on e.brand is not distinct from p.brand and e.user_id = p.user_id
  union all by name
  select * from all_rows where user_id is null
)"""

_LTV = """
anchors as (
  select distinct user_id, brand, cast(attribution_at as date) as a from merged
  where user_id is not null and brand is not null
),
sums as (
  select an.user_id, an.brand, an.a,
         sum(case when l.shipment_created_at between an.a and an.a + 7 then l.price_cents else 0 end) / 100.0 as d7,
         sum(case when l.shipment_created_at between an.a and an.a + 14 then l.price_cents else 0 end) / 100.0 as d14,
         sum(case when l.shipment_created_at between an.a and an.a + 30 then l.price_cents else 0 end) / 100.0 as d30,
         sum(case when l.shipment_created_at between an.a and an.a + 60 then l.price_cents else 0 end) / 100.0 as d60,
         sum(case when l.shipment_created_at between an.a and an.a + 90 then l.price_cents else 0 end) / 100.0 as d90,
         sum(case when l.shipment_created_at >= an.a then l.price_cents else 0 end) / 100.0 as dfull,
         min(l.shipment_created_at_timestamp) as fs, min(l.transaction_timestamp_financial) as ft
  from anchors an join ledger_lines l on l.user_id = an.user_id and l.brand = an.brand
  group by an.user_id, an.brand, an.a
),
prospects as (
  select m.*, s.fs as first_shipment_at, s.ft as first_transaction_at,
         case when m.user_created_at >= timestamptz '2025-01-15 00:00:00+00' - interval 7 day then null else coalesce(s.d7, 0) end as ltv_day7,
         case when m.user_created_at >= timestamptz '2025-01-15 00:00:00+00' - interval 14 day then null else coalesce(s.d14, 0) end as ltv_day14,
         case when m.user_created_at >= timestamptz '2025-01-15 00:00:00+00' - interval 30 day then null else coalesce(s.d30, 0) end as ltv_day30,
         case when m.user_created_at >= timestamptz '2025-01-15 00:00:00+00' - interval 60 day then null else coalesce(s.d60, 0) end as ltv_day60,
         case when m.user_created_at >= timestamptz '2025-01-15 00:00:00+00' - interval 90 day then null else coalesce(s.d90, 0) end as ltv_day90,
         coalesce(s.dfull, 0) as ltv_full
  from merged m left join sums s
    on s.user_id = m.user_id and s.brand = m.brand and s.a = cast(m.attribution_at as date)
)"""

PROSPECT_SELECT = """anonymous_id, brand, user_id, user_created_at, user_conversion_type, user_type, is_admin, is_pro,
  first_event_at, first_login_at, first_user_id_at, first_sign_up_at, first_generate_lead_at, first_quote_at,
  first_start_shipping_at, first_begin_checkout_at, first_purchase_at, attribution_at, channel, source, utm_medium,
  utm_source, utm_campaign, utm_term, landing_page, first_shipment_at, first_transaction_at, ltv_day7, ltv_day14,
  ltv_day30, ltv_day60, ltv_day90, ltv_full"""


def chain(variant: str = "default") -> str:
    """`with ...` clause defining every stage up to `prospects`."""
    if variant == "term":
        rows = f"all_rows as (select {_VISITOR_COLS} from touched)"
        return f"with {UNIFIED_CTE},{_MILESTONES},{_identity(variant)},{_TOUCH},\n{rows},{_MERGE},{_LTV}"
    rows = f"all_rows as (select {_VISITOR_COLS} from touched union all by name select {_VISITOR_COLS} from backfill)"
    return f"with {UNIFIED_CTE},{_MILESTONES},{_identity(variant)},{_TOUCH},{_BACKFILL},\n{rows},{_MERGE},{_LTV}"


VISITOR_MILESTONES = f"""with {UNIFIED_CTE},{_MILESTONES}
select anonymous_id, brand, unq_users, user_id, unq_att_noemail_source, unq_att_paid_source, {_MILESTONE_LIST},
       user_email, total_rs_revenue from milestones"""

VISITOR_IDENTITY = f"""{chain()}
select anonymous_id, brand, user_id, user_created_at, registration_domain, is_admin, is_pro, first_event_at,
       first_user_id_at, user_conversion_type, user_type from identity"""

FIRST_TOUCH = f"""{chain()}
select anonymous_id, brand, attribution_at, channel, source, utm_medium, utm_source, utm_campaign, utm_term, landing_page
from touched"""

MISSING_USER_BACKFILL = f"""{chain()}
select anonymous_id, brand, user_id, user_created_at, user_email, registration_domain, is_admin, is_pro, unq_users,
       user_conversion_type, user_type, attribution_at, channel, source, utm_medium, utm_source from backfill"""

DEVICE_MERGE = f"""{chain()}
select anonymous_id, brand, user_id, unq_users, user_created_at, first_event_at, attribution_at, channel, source,
       utm_campaign, landing_page from merged"""

PROSPECT_LTV = f"""{chain()}
select anonymous_id, brand, user_id, first_shipment_at, first_transaction_at, ltv_day7, ltv_day14, ltv_day30,
       ltv_day60, ltv_day90, ltv_full from prospects"""

PROSPECT_ATTRIBUTION = f"""{chain()}
select {PROSPECT_SELECT} from prospects"""

PROSPECT_ATTRIBUTION_TERM = f"""{chain("term")}
select {PROSPECT_SELECT} from prospects"""

STAGE_AUDIT = f"""{chain()}
select 1 as stage_order, 'web_events_unify' as stage, count(*) as rows_count, count(distinct user_id) as users from unified
union all select 2, 'visitor_milestones', count(*), count(distinct user_id) from milestones
union all select 3, 'visitor_identity', count(*), count(distinct user_id) from identity
union all select 4, 'first_touch', count(*), null from touched
union all select 5, 'missing_user_backfill', count(*), count(distinct user_id) from backfill
union all select 6, 'device_merge', count(*), count(distinct user_id) from merged
union all select 7, 'prospect_attribution', count(*), count(distinct user_id) from prospects"""
