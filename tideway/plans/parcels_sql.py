"""Plain-SQL statements (DuckDB dialect) of the parcel operations jobs."""

from __future__ import annotations

SHIPMENT_EXCEPTIONS = """
with reasons as (
  select *, unnest([
    case when state = 'exception' then 'exception' end,
    case when cast(arrival_date as date) > cast(original_arrival_date as date) then 'moved' end,
    case when delivered_at is null and state is distinct from 'cancelled' and cast(arrival_date as date) < date '2025-01-15'
         then 'overdue' end,
    case when forced_action <> '<NA>' then 'forced' end,
    case when reactivated then 'reactivated' end]) as reason
  from v5_shipments
)
select _id, reason, leg_id, carrier_service_level_id, traveler_id, user_id, nullif(club_session_id, '<NA>'),
       nullif(micro_site_id, '<NA>'), destination_ship_point.company_name,
       destination_ship_point.delivery_address_line || ' ' || destination_ship_point.delivery_address_line_1
from reasons where reason is not null"""

LANE_PADDING_ADVICE = """
with delivered as (
  select carrier_service_level_id as service, origination_ship_point.state as o, destination_ship_point.state as d, padding_days,
         cast(delivered_at as date) - cast(ship_date as date) - transit_days as late
  from v5_shipments
  where delivered_at is not null and ship_date is not null and transit_days is not null and state is distinct from 'cancelled'
)
select service, o, d, count(*), avg(padding_days), avg(case when late <= coalesce(padding_days, 0) then 1.0 else 0.0 end),
       greatest(0, list_sort(list(late))[cast(ceil(count(*) * 0.95::decimal(3, 2)) as bigint)])
from delivered group by service, o, d"""

_LABELS = """
labels as (
  select order_id, sum(order_line_item_price_cents) / 100.0 as billed, sum(coalesce(cost_cents, 0)) / 100.0 as cost
  from (select distinct * from ledger_lines) where v5_product_type = 'V5::Label' and state in ('enqueued', 'cancelled')
  group by order_id
)"""

CARRIER_REFUND_CLAIMS = f"""
with {_LABELS},
live as (select *, count(*) over (partition by order_id) as parcels from v5_shipments where state is distinct from 'cancelled')
select _id, s.order_id, carrier_id, carrier_service_level_id, carrier_tracking_id, cast(in_transit_at as date),
       cast(estimated_carrier_delivery_date as date), cast(delivered_at as date),
       cast(delivered_at as date) - cast(estimated_carrier_delivery_date as date), cost / parcels
from live s left join labels l on l.order_id = s.order_id
where cast(delivered_at as date) > cast(estimated_carrier_delivery_date as date) and carrier_tracking_id <> '<NA>'
  and forced_delivered_at is null and force_delivered_at is null"""

ORDER_BILLING_RECONCILIATION = f"""
with {_LABELS},
shipped as (
  select order_id, count(*) filter (state is distinct from 'cancelled') as live, count(*) filter (state = 'cancelled') as gone
  from v5_shipments group by order_id
),
both_sides as (
  select coalesce(s.order_id, l.order_id) as order_id, coalesce(live, 0) as live, coalesce(gone, 0) as gone,
         coalesce(billed, 0) as billed
  from shipped s full join labels l on l.order_id = s.order_id
)
select order_id, case when live > 0 then 'shipped_not_billed' when gone > 0 then 'refund_due' else 'never_shipped' end,
       live, gone, billed
from both_sides where (live > 0) = (billed <= 0) and (live > 0 or billed > 0)"""
