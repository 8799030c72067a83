"""Plain-SQL statements (DuckDB dialect) of the spend, funnel and report jobs, over the landed tables."""

from __future__ import annotations

from tideway.plans.attribution_sql import chain
from tideway.plans.events_sql import fold_sql

_CHANNEL = """case campaign_advertising_channel_type when 'SEARCH' then 'Paid Search'
  when 'PERFORMANCE_MAX' then 'Performance Max' when 'VIDEO' then 'YouTube' end"""


def _masks(col: str = "spend", date: str = "spend_date") -> str:
    return ", ".join(
        f"case when {date} < date '2025-01-15' - {n} then {col} end as spend_day{n}" for n in (7, 14, 30, 60, 90)
    )


SPEND_CTES = f"""
directory as (
  select a.customer_id, a.customer_descriptive_name as brand, b.campaign_id, b.campaign_budget_name as campaign_name
  from (select distinct customer_id, customer_descriptive_name from google_campaign_daily) a
  join (select distinct customer_id, campaign_id, campaign_budget_name from google_campaign_daily) b
    on a.customer_id = b.customer_id
),
google_spend as (
  select * from (
    select g.segments_date as spend_date, {_CHANNEL} as channel, 'Google' as source, d.brand,
           cast(g.campaign_id as varchar) as campaign, d.campaign_name,
           sum(g.metrics_cost_micros) / 1000000.0 as spend, cast(sum(g.metrics_impressions) as bigint) as impressions,
           cast(sum(g.metrics_clicks) as bigint) as clicks
    from google_campaign_daily g join directory d on g.campaign_id = d.campaign_id
    group by all
  ) where spend > 0
),
platform_spend as (
  select report_date as spend_date, case platform when 'bing' then 'Paid Search' else 'Paid Social' end as channel,
         case platform when 'bing' then 'Bing' else 'Facebook' end as source, account_name as brand,
         campaign_name as campaign, cast(sum(spend) as decimal(28,2)) as spend, cast(sum(impressions) as bigint) as impressions,
         cast(sum(clicks) as bigint) as clicks
  from platform_spend_daily where platform in ('bing', 'facebook') and spend > 0
  group by all
),
offline_spend as (
  select report_date as spend_date, 'Offline' as channel, 'Offline' as source, account_name as brand,
         cast(null as varchar) as campaign, cast(spend as decimal(28,2)) as spend, cast(null as bigint) as impressions,
         cast(null as bigint) as clicks
  from platform_spend_daily where platform = 'offline' and spend > 0
),
all_spend as (
  select spend_date, channel, source, brand, campaign, campaign as campaign_name, cast(spend as double) as spend,
         impressions, clicks from platform_spend
  union all
  select spend_date, channel, source, brand, campaign, campaign_name, spend, impressions, clicks from google_spend
  union all
  select spend_date, channel, source, brand, campaign, campaign as campaign_name, cast(spend as double), impressions,
         clicks from offline_spend
),
ad_spend as (
  select spend_date, channel, source, brand, campaign, campaign_name, spend, {_masks()}, impressions, clicks
  from all_spend
),
campaign_days as (
  select segments_date, campaign_id, campaign_name, campaign_advertising_channel_type,
         sum(metrics_cost_micros) as micros
  from google_campaign_daily where metrics_cost_micros > 0 group by all
),
group_days as (
  select segments_date, campaign_id, ad_group_campaign, ad_group_id, ad_group_name, ad_group_type,
         sum(metrics_cost_micros) as micros
  from google_ad_group_daily where metrics_cost_micros > 0 group by all
),
account_names as (
  select distinct c.campaign_id, a.customer_descriptive_name as brand
  from (select distinct campaign_id, customer_id from google_campaign_daily) c
  join (select distinct customer_id, customer_descriptive_name from google_campaign_daily) a
    on a.customer_id = c.customer_id
),
adgroup_spend as (
  select n.brand, cd.segments_date as spend_date, {_CHANNEL} as channel, 'Google' as source, cd.campaign_id,
         cd.campaign_name, gd.ad_group_id, gd.ad_group_name,
         coalesce(gd.micros, cd.micros) / 1000000.0 as spend,
         {_masks("coalesce(gd.micros, cd.micros) / 1000000.0", "cd.segments_date")}
  from campaign_days cd
  left join group_days gd on gd.segments_date = cd.segments_date and gd.campaign_id = cd.campaign_id
  join account_names n on n.campaign_id = cd.campaign_id
)"""


def _display(source: str, campaign: str, adgroup: bool = False) -> str:
    head = f"""case when {source} = 'Google' and contains({fold_sql(campaign)}, 'pmax') then 'Google - Pmax'
      when {source} in ('Bing', 'Google') and contains({fold_sql(campaign)}, '_brand_') then {source} || ' - Brand'
      when {source} in ('Bing', 'Google') and {campaign} is not null then {source} || ' - Non-Brand'"""
    if adgroup:
        return head + " end"
    return head + f" when {source} in ('Offline', 'Organic', 'Facebook') then {source} else 'Other Sources' end"


def _funnel(keys: str, source_table: str = "prospects") -> str:
    return f"""
  select {keys}, count(*) as prospects, count(first_generate_lead_at) as leads, count(distinct user_id) as users,
         count(first_sign_up_at) as sign_up, count(first_login_at) as login, count(first_quote_at) as quote,
         count(first_start_shipping_at) as start_shipping, count(first_begin_checkout_at) as begin_checkout,
         count(first_shipment_at) as purchase, sum(cast(round(ltv_day7 * 100) as bigint)) / 100.0 as revenue_day7, sum(cast(round(ltv_day14 * 100) as bigint)) / 100.0 as revenue_day14,
         sum(cast(round(ltv_day30 * 100) as bigint)) / 100.0 as revenue_day30, sum(cast(round(ltv_day60 * 100) as bigint)) / 100.0 as revenue_day60, sum(cast(round(ltv_day90 * 100) as bigint)) / 100.0 as revenue_day90,
         sum(cast(round(ltv_full * 100) as bigint)) / 100.0 as revenue_total
  from (select *, cast(attribution_at as date) as attribution_date from {source_table}
        where attribution_at is not null and is_admin is not true and is_pro is not true)
  group by {keys}"""


_CAMPAIGN_KEYS = "brand, attribution_date, source, utm_campaign"
_TERM_KEYS = "brand, attribution_date, channel, source, utm_medium, utm_source, utm_campaign, utm_term"

CAMPAIGN_DIRECTORY = f"with {SPEND_CTES} select customer_id, brand, campaign_id, campaign_name from directory"
GOOGLE_CAMPAIGN_SPEND = f"with {SPEND_CTES} select * from google_spend"
PLATFORM_SPEND = f"with {SPEND_CTES} select * from platform_spend"
OFFLINE_SPEND = f"with {SPEND_CTES} select * from offline_spend"
AD_SPEND_DAILY = f"with {SPEND_CTES} select * from ad_spend"
SPEND_MATURITY_MASK = f"""with {SPEND_CTES}
select spend_date, source, brand, campaign, spend, spend_day7, spend_day14, spend_day30, spend_day60, spend_day90
from ad_spend"""
ADGROUP_DAILY_SPEND = f"with {SPEND_CTES} select * from adgroup_spend"

CAMPAIGN_FUNNEL = f"{chain()}, funnel as ({_funnel(_CAMPAIGN_KEYS)}) select * from funnel"
TERM_FUNNEL = f"{chain('term')}, funnel as ({_funnel(_TERM_KEYS)}) select * from funnel"

_REPORT = f"""
funnel as ({_funnel(_CAMPAIGN_KEYS)}),
report as (
  select case when s.mark then s.brand else f.brand end as brand,
         case when s.mark then s.spend_date else f.attribution_date end as event_date,
         case when s.mark then s.source else f.source end as source,
         coalesce(s.campaign_name, f.utm_campaign) as campaign,
         s.spend, s.spend_day7, s.spend_day30, s.spend_day90, s.impressions, s.clicks,
         f.prospects, f.users, f.purchase, f.revenue_day7, f.revenue_day30, f.revenue_day90, f.revenue_total,
         f.leads, f.quote, f.start_shipping, f.begin_checkout, f.sign_up
  from (select *, true as mark from ad_spend where spend_date >= date '2024-04-09') s
  full outer join funnel f
    on s.brand = f.brand and s.spend_date = f.attribution_date and s.source = f.source and s.campaign = f.utm_campaign
)"""

CAMPAIGN_REPORT = f"""{chain()}, {SPEND_CTES}, {_REPORT}
select * exclude (leads, quote, start_shipping, begin_checkout, sign_up), {_display('source', 'campaign')} as display_source
from report"""

DISPLAY_SOURCE = f"""{chain()}, {SPEND_CTES}, {_REPORT}
select distinct source, campaign, {_display('source', 'campaign')} as display_source from report"""

ADGROUP_REPORT = f"""{chain('term')}, {SPEND_CTES}, funnel as ({_funnel(_TERM_KEYS)})
select s.brand, s.spend_date as event_date, s.source, s.campaign_name as campaign, s.ad_group_name as adgroup,
       s.spend, s.spend_day7, s.spend_day90, f.prospects, f.users, f.purchase, f.revenue_day7, f.revenue_total,
       {_display('s.source', 's.campaign_name', adgroup=True)} as display_source
from adgroup_spend s join funnel f
  on s.brand = f.brand and s.spend_date = f.attribution_date and s.source = f.source
 and cast(s.campaign_id as varchar) = f.utm_campaign and cast(s.ad_group_id as varchar) = f.utm_term
where s.spend_date >= date '2024-04-09' and f.source = 'Google'"""

CAMPAIGN_ROAS = f"""{chain()}, {SPEND_CTES}, {_REPORT},
g as (
  select brand, source, campaign, date_trunc('month', event_date) as month,
         sum(spend_day30) as spend30,
         sum(cast(round(case when spend_day30 is not null or spend is null then revenue_day30 end * 100) as bigint)) / 100.0 as revenue30,
         sum(spend_day90) as spend90,
         sum(cast(round(case when spend_day90 is not null or spend is null then revenue_day90 end * 100) as bigint)) / 100.0 as revenue90,
         count(spend) as spend_rows
  from report group by all
)
select brand, source, campaign, cast(month as date) as month, spend30, revenue30,
       case when spend30 is null or spend30 = 0 then null else revenue30 / spend30 end as roas30,
       spend90, revenue90, case when spend90 is null or spend90 = 0 then null else revenue90 / spend90 end as roas90
from g where spend_rows > 0"""

CHANNEL_CAC_MONTHLY = f"""{chain()}, {SPEND_CTES},
s as (select brand, channel, date_trunc('month', spend_date) as month, sum(spend) as spend from ad_spend group by all),
u as (
  select brand, channel, date_trunc('month', cast(attribution_at as date)) as month, count(distinct user_id) as new_users
  from prospects where user_id is not null and is_admin is not true and is_pro is not true group by all
)
select case when s.month is not null then s.brand else u.brand end as brand,
       case when s.month is not null then s.channel else u.channel end as channel,
       cast(coalesce(s.month, u.month) as date) as month, s.spend, coalesce(u.new_users, 0) as new_users,
       case when coalesce(u.new_users, 0) = 0 or s.spend is null then null else s.spend / u.new_users end as cac
from s full outer join u on s.brand = u.brand and s.channel = u.channel and s.month = u.month"""

CHANNEL_MIX_MONTHLY = f"""{chain()},
g as (
  select brand, date_trunc('month', cast(attribution_at as date)) as month, channel, count(*) as prospects,
         count(distinct user_id) as users
  from prospects where attribution_at is not null group by all
)
select brand, cast(month as date) as month, channel, prospects, users,
       prospects / sum(prospects) over (partition by brand, month) as prospect_share,
       case when sum(users) over (partition by brand, month) > 0
            then users / sum(users) over (partition by brand, month) end as user_share
from g"""

REVENUE_RECONCILIATION = f"""with {chain().removeprefix('with ')},
w as (
  select brand, cast(timestamp_utc as date) as day, count(*) as purchases, cast(sum(revenue) as double) as web_revenue
  from unified where feed = 'purchase' group by all
),
l as (
  select nullif(brand, '<NA>') as brand, transaction_date_financial as day, sum(order_line_item_price_cents) / 100.0 as ledger_revenue
  from ledger_lines
  where nullif(state, '<NA>') = 'enqueued' and v5_product_type = 'V5::Label' and transaction_date_financial >= date '2024-04-09'
  group by all
)
select case when w.day is not null then w.brand else l.brand end as brand, coalesce(w.day, l.day) as day,
       coalesce(w.purchases, 0) as purchases,
       case when w.day is not null then w.web_revenue else 0.0 end as web_revenue,
       coalesce(l.ledger_revenue, 0.0) as ledger_revenue,
       (case when w.day is not null then w.web_revenue else 0.0 end) - coalesce(l.ledger_revenue, 0.0) as difference
from w full outer join l on w.brand = l.brand and w.day = l.day"""


def _brand_daily_kpis() -> str:
    from tideway.plans.ledger_sql import CLEAN_LEDGER_CTE, _KPI_SELECT, _kpis

    return f"""{chain()}, {SPEND_CTES}, {CLEAN_LEDGER_CTE},
metrics as (select {_KPI_SELECT} from ({_kpis('transaction_financial_date')})),
s as (select brand, spend_date as day, sum(spend) as spend from ad_spend group by all),
u as (select brand, cast(attribution_at as date) as day, count(distinct user_id) as new_users
      from prospects where user_id is not null group by all),
m as (select brand, report_date as day, sum(cast(round(total_revenue * 100) as bigint)) / 100.0 as total_revenue,
             sum(cast(round(gross_profit * 100) as bigint)) / 100.0 as gross_profit from metrics group by all),
keys as (select brand, day from s union select brand, day from u union select brand, day from m)
select k.brand, k.day, coalesce(s.spend, 0.0) as spend, coalesce(u.new_users, 0) as new_users,
       coalesce(m.total_revenue, 0.0) as total_revenue, coalesce(m.gross_profit, 0.0) as gross_profit
from keys k
left join s on s.brand = k.brand and s.day = k.day
left join u on u.brand = k.brand and u.day = k.day
left join m on m.brand = k.brand and m.day = k.day
where k.brand is not null and k.day between date '2024-04-09' and date '2024-12-31'
  and (coalesce(s.spend, 0) <> 0 or coalesce(u.new_users, 0) <> 0 or coalesce(m.total_revenue, 0) <> 0
       or coalesce(m.gross_profit, 0) <> 0)"""


BRAND_DAILY_KPIS = _brand_daily_kpis()

STREAM_SPEND_PACING = f"""with {SPEND_CTES},
d as (select brand, source, date_trunc('month', spend_date) as month, spend_date, sum(spend) as day_spend
      from all_spend group by all)
select brand, source, cast(month as date) as month, spend_date, day_spend,
       sum(day_spend) over (partition by brand, source, month order by spend_date
                            rows between unbounded preceding and current row) as month_to_date
from d"""

CHANNEL_VALUE_MONTHLY = f"""{chain()}
select brand, channel, cast(date_trunc('month', cast(attribution_at as date)) as date) as month,
       count(distinct user_id) as new_users,
       count(ltv_day30) as matured30, sum(cast(round(ltv_day30 * 100) as bigint)) / count(ltv_day30) / 100.0 as mean_ltv_day30,
       count(ltv_day90) as matured90, sum(cast(round(ltv_day90 * 100) as bigint)) / count(ltv_day90) / 100.0 as mean_ltv_day90
from prospects
where user_id is not null and is_admin is not true and is_pro is not true
group by all"""

CAMPAIGN_STEP_COSTS = f"""{chain()}, {SPEND_CTES}, {_REPORT},
months as (
  select brand, source, campaign, cast(date_trunc('month', event_date) as date) as month, sum(spend) as spend,
         coalesce(sum(leads), 0) as leads, coalesce(sum(quote), 0) as quote, coalesce(sum(start_shipping), 0) as start_shipping,
         coalesce(sum(begin_checkout), 0) as begin_checkout, coalesce(sum(sign_up), 0) as sign_up,
         coalesce(sum(purchase), 0) as purchase
  from report group by all having count(spend) > 0
)
select *, spend / nullif(leads, 0), spend / nullif(quote, 0), spend / nullif(start_shipping, 0),
       spend / nullif(begin_checkout, 0), spend / nullif(sign_up, 0), spend / nullif(purchase, 0)
from months"""

ADGROUP_EFFICIENCY = f"""{chain('term')}, funnel as ({_funnel(_TERM_KEYS)}),
spend as (
  select campaign_id, ad_group_id, cast(date_trunc('month', segments_date) as date) as month,
         arg_max_null(ad_group_name, segments_date) as ad_group_name, sum(metrics_cost_micros) / 1000000.0 as spend
  from google_ad_group_daily where segments_date >= date '2024-04-09' and metrics_cost_micros > 0 group by all
)
select s.*, coalesce(sum(prospects), 0), coalesce(sum(leads), 0), coalesce(sum(quote), 0), coalesce(sum(start_shipping), 0),
       coalesce(sum(begin_checkout), 0), coalesce(sum(sign_up), 0), coalesce(sum(login), 0), coalesce(sum(purchase), 0),
       sum(revenue_day14), sum(revenue_day60)
from spend s left join funnel f
  on f.source = 'Google' and f.utm_campaign = cast(s.campaign_id as varchar) and f.utm_term = cast(s.ad_group_id as varchar)
 and date_trunc('month', f.attribution_date) = s.month
group by s.campaign_id, s.ad_group_id, s.month, s.ad_group_name, s.spend"""

CAMPAIGN_REVENUE_OUTLOOK = f"""{chain()},
users as (
  select *, case when ltv_day90 is not null then 90 when ltv_day60 is not null then 60 when ltv_day30 is not null then 30
                 when ltv_day14 is not null then 14 when ltv_day7 is not null then 7 else 0 end as horizon,
         coalesce(ltv_day90, ltv_day60, ltv_day30, ltv_day14, ltv_day7, 0) as known
  from prospects
  where user_id is not null and attribution_at is not null and is_admin is not true and is_pro is not true
),
growth as (
  select source, avg(ltv_day90 - ltv_day60) as a60, avg(ltv_day90 - ltv_day30) as a30, avg(ltv_day90 - ltv_day14) as a14,
         avg(ltv_day90 - ltv_day7) as a7, avg(ltv_day90) as a0
  from users where horizon = 90 group by source
)
select brand, u.source, utm_campaign, cast(date_trunc('month', cast(attribution_at as date)) as date) as month, count(*),
       count(*) filter (horizon = 90), coalesce(sum(ltv_day90), 0),
       sum(known + coalesce(case horizon when 60 then a60 when 30 then a30 when 14 then a14 when 7 then a7 when 0 then a0 end, 0))
from users u left join growth g on g.source is not distinct from u.source
group by all"""
