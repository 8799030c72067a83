"""Plain-SQL statements (DuckDB dialect) of the user, shipment and segment jobs, over the landed tables."""

from __future__ import annotations

_BRAND_BY_CODE = """case registration_domain when 'haulquokka' then 'Haul Quokka' when 'skipelican' then 'Ski Pelican'
  when 'toteheron' then 'Tote Heron' when 'campotter' then 'Camp Otter' when 'bagibis' then 'Bag Ibis'
  when 'schoolmarten' then 'School Marten' when 'playlynx' then 'Play Lynx' end"""

PROFILE_CTE = f"""
profiles as (
  select _id as user_id, registration_domain, {_BRAND_BY_CODE} as brand, created_at as user_created_at,
         case when contains(email, '@') then split_part(email, '@', 2) end as email_domain,
         segment_user_profile_gender as gender, segment_user_profile_is_pro as is_pro,
         segment_user_profile_is_admin as is_admin, segment_user_profile_is_vip as is_vip,
         segment_user_profile_is_user as is_user, provider, registered_device, registration_location,
         segment_user_profile_country_of_residence as country, country_code, birth_date, club_name, default_address_id,
         last_sign_in_ip, affiliate_id, hear_about_us, sign_in_count
  from app_users where created_at >= timestamptz '2019-01-01 00:00:00+00'
)"""

_HORIZONS = [("day7_ltv", "7"), ("day30_ltv", "30"), ("day60_ltv", "60"), ("day90_ltv", "90"), ("day120_ltv", "120"),
             ("year1_ltv", "interval 1 year"), ("year2_ltv", "interval 2 year"), ("year3_ltv", "interval 3 year"),
             ("year4_ltv", "interval 4 year"), ("year5_ltv", "interval 5 year")]
_LTV_LIST = ", ".join(n for n, _ in _HORIZONS) + ", full_ltv"

LTV_CTE = f"""
ltv as (
  select p.user_id,
         {", ".join(f"coalesce(sum(case when l.shipment_created_at >= cast(p.user_created_at as date) and l.shipment_created_at < cast(p.user_created_at as date) + {h} then l.price_cents end), 0) / 100.0 as {n}" for n, h in _HORIZONS)},
         coalesce(sum(case when l.shipment_created_at >= cast(p.user_created_at as date) then l.price_cents end), 0) / 100.0 as full_ltv
  from profiles p left join ledger_lines l on l.user_id = p.user_id and l.brand = p.brand
  group by p.user_id
)"""

COUNTS_CTE = """
eligible as (
  select 'origination' as end_point, user_id, origination_ship_point as sp from v5_shipments
  where state is not null and state <> 'cancelled' and user_id is not null and origination_ship_point is not null
    and origination_ship_point.facility_id in ('<NA>', '<N/A>')
  union all
  select 'destination', user_id, destination_ship_point from v5_shipments
  where state is not null and state <> 'cancelled' and user_id is not null and destination_ship_point is not null
    and destination_ship_point.facility_id in ('<NA>', '<N/A>')
),
counts as (
  select end_point, 'city' as level, user_id, sp.country_code || '-' || sp.state || '-' || sp.city as location, count(*) as shipments
  from eligible group by all
  union all
  select end_point, 'state', user_id, sp.country_code || '-' || sp.state, count(*) from eligible group by all
  union all
  select end_point, 'zip', user_id, sp.country_code || '-' || sp.zip5, count(*) from eligible group by all
)"""


def _home(level: str, name: str) -> str:
    return f"""
{name}_modes as (
  select * from counts where level = '{level}'
  qualify row_number() over (partition by user_id, end_point order by shipments desc, location asc nulls last) = 1
),
{name} as (
  select coalesce(o.user_id, d.user_id) as user_id, coalesce(o.location, d.location) as {name}
  from (select * from {name}_modes where end_point = 'origination') o
  full outer join (select * from {name}_modes where end_point = 'destination') d on o.user_id = d.user_id
)"""


HOMES_CTE = f"{COUNTS_CTE},{_home('city', 'user_geo')},{_home('state', 'user_state')},{_home('zip', 'user_zip')}"

USER_VALUE_CTE = f"""{PROFILE_CTE},{LTV_CTE},{HOMES_CTE},
user_value as (
  select p.*, g.user_geo, s.user_state, z.user_zip, {", ".join(f"t.{n}" for n, _ in _HORIZONS)}, t.full_ltv
  from profiles p join ltv t on t.user_id = p.user_id
  left join user_geo g on g.user_id = p.user_id
  left join user_state s on s.user_id = p.user_id
  left join user_zip z on z.user_id = p.user_id
)"""

USER_PROFILES = f"with {PROFILE_CTE} select * from profiles"
SIGNUP_LTV = f"with {PROFILE_CTE},{LTV_CTE} select t.user_id, p.brand, {_LTV_LIST} from ltv t join profiles p using (user_id)"
LOCATION_COUNTS = f"with {COUNTS_CTE} select end_point, level, user_id, location, shipments from counts"
USER_HOME_CITY = f"with {HOMES_CTE} select * from user_geo"
USER_HOME_STATE = f"with {HOMES_CTE} select * from user_state"
USER_HOME_ZIP = f"with {HOMES_CTE} select * from user_zip"
USER_VALUE = f"with {USER_VALUE_CTE} select * from user_value"



def exact_mean(expr: str) -> str:
    """Mean of currency values computed from integer cents, as the jobs compute it."""
    return f"sum(cast(round(({expr}) * 100) as bigint)) / count({expr}) / 100.0"


_MEANS = ", ".join(f"{exact_mean(c)} as {c}" for c in
                   ("day30_ltv", "day90_ltv", "day120_ltv", "year1_ltv", "year2_ltv", "year3_ltv"))
_BLANK = "({c} in ('', '<NA>', 'none', 'None') or upper({c}) = 'N/A' or lower({c}) = 'na')"


def _segment(dim_expr: str, name: str, keep_null: bool = False) -> str:
    where = "" if keep_null else f" and {name} is not null"
    return f"""with {USER_VALUE_CTE}
select brand, {name}, count(*) as total_users, {_MEANS}
from (select *, {dim_expr} as dim_value from user_value) v
  cross join (select 1) one
where is_pro = false{where.replace(name, 'dim_value')}
group by brand, dim_value
having count(*) > 50""".replace(f"select brand, {name},", f"select brand, dim_value as {name},")


SEGMENT_LTV_CITY = _segment("user_geo", "user_geo")
SEGMENT_LTV_STATE = _segment("user_state", "user_state")
SEGMENT_LTV_ZIP = _segment("user_zip", "user_zip")
SEGMENT_LTV_DEVICE = _segment("registered_device", "registered_device")
SEGMENT_LTV_CLUB = _segment(f"case when {_BLANK.format(c='club_name')} then 'No-Club' else club_name end", "club_name")
SEGMENT_LTV_HEAR_ABOUT_US = _segment(
    f"case when hear_about_us is null or {_BLANK.format(c='hear_about_us')} then 'NA' else hear_about_us end",
    "hear_about_us", keep_null=True,
)
SEGMENT_LTV_COUNTRY = _segment("case when country = 'US' then 'United States' else country end", "country")

COHORT_LTV_MONTHLY = f"""with {USER_VALUE_CTE}
select brand, cast(date_trunc('month', cast(user_created_at as date)) as date) as user_created, count(*) as total_users,
       {exact_mean("day7_ltv")} as day7_ltv,
       {", ".join(exact_mean(f"case when user_created_at < timestamptz '2025-01-15 00:00:00+00' - interval {n} day then {c} end") + f" as {c}" for c, n in [("day30_ltv", 30), ("day90_ltv", 90), ("day120_ltv", 120), ("year1_ltv", 365), ("year2_ltv", 730), ("year3_ltv", 1095)])}
from user_value where is_pro = false and is_admin = false
group by all"""

_UTC = "cast(timezone('UTC', {c}) as timestamp)"

SHIPMENT_FACTS_CTE = f"""
facts as (
  select cast(created_at as date) as created_date, {_UTC.format(c='created_at')} as created_at,
         cast(arrival_date as date) as arrival_date, cast(ship_date as date) as ship_date,
         cast(delivered_at as date) as delivered_date, {_UTC.format(c='delivered_at')} as delivered_at,
         {_UTC.format(c='in_transit_at')} as in_transit_at, {_UTC.format(c='forced_date')} as forced_action_at,
         {_UTC.format(c='forced_delivered_at')} as force_delivered_at,
         cast(force_delivered_at as date) as forced_delivered_date,
         cast(estimated_carrier_delivery_date as date) as estimated_carrier_delivery_date,
         _id as shipment_id, order_id, tracking_id, replace(tracking_id, ' -r', '') as base_tracking_id, carrier_id,
         state as shipment_state, user_id,
         origination_ship_point.city as origination_city, origination_ship_point.state as origination_state,
         origination_ship_point.zip5 as origination_zip_code, origination_ship_point.country_code as origination_country_code,
         nullif(origination_ship_point.facility_id, '<N/A>') as origination_facility_id,
         origination_ship_point.delivery_address_line || ' ' || origination_ship_point.delivery_address_line_1
           as full_origination_address_line,
         destination_ship_point.city as destination_city, destination_ship_point.state as destination_state,
         destination_ship_point.zip5 as destination_zip_code, destination_ship_point.country_code as destination_country_code,
         nullif(destination_ship_point.facility_id, '<N/A>') as destination_facility_id,
         destination_ship_point.delivery_address_line || ' ' || destination_ship_point.delivery_address_line_1
           as full_destination_address_line,
         origination_ship_point.cruise as origination_cruise_flag, destination_ship_point.cruise as destination_cruise_flag,
         cast(case when origination_ship_point.cruise = 1 or destination_ship_point.cruise = 1 then 1 else 0 end as bigint)
           as cruise_shipment_flag
  from v5_shipments
)"""

SHIPMENT_FACTS = f"with {SHIPMENT_FACTS_CTE} select * from facts"

DELIVERY_DELAY_BY_CARRIER = f"""with {SHIPMENT_FACTS_CTE}
select carrier_id, cast(date_trunc('month', ship_date) as date) as month, count(*) as delivered,
       count(case when delivered_date <= arrival_date then 1 end) as on_time,
       count(case when delivered_date <= arrival_date then 1 end) / count(*) as on_time_rate,
       avg(delivered_date - arrival_date) as mean_delay_days
from facts
where delivered_date is not null and arrival_date is not null and shipment_state is distinct from 'cancelled'
group by all"""
