-- Finance KPIs per brand, carrier, payment method and financial date, straight from the raw ledger.
with l as (
  select nullif(brand, '<NA>') as brand, carrier, nullif(carrier_display_name, '<NA>') as carrier_display_name,
         payment_method, transaction_date_financial as report_date, nullif(state, '<NA>') as st,
         v5_product_type as pt, order_line_item_price_cents as price, cost_cents as cost,
         nullif(order_line_item_category, '<NA>') as cat, nullif(tracking_id, '<NA>') as tr, order_id
  from ledger_lines
), g as (
  select brand, carrier, carrier_display_name, payment_method, report_date,
         count(distinct case when st = 'enqueued' then tr end) - count(distinct case when st = 'cancelled' then tr end) as ship,
         sum(price) as total,
         sum(case when pt = 'V5::Label' and st in ('enqueued', 'cancelled') then price else 0 end) as item,
         sum(case when pt = 'V5::Insurance' then price else 0 end) as ins,
         sum(case when pt = 'V5::Discount' and cat in ('coupon', 'wholesale', 'upgrade', 'comp', 'bundle')
                   and st in ('enqueued', 'cancelled') then price else 0 end) as disc,
         sum(case when pt = 'V5::Label' and st in ('enqueued', 'cancelled') then coalesce(cost, 0) else 0 end) as cogs,
         sum(case when pt = 'V5::Fee' then price else 0 end) as fee,
         sum(case when st in ('enqueued', 'cancelled') then price else 0 end) as net,
         count(distinct case when st in ('enqueued', 'cancelled') then order_id end) as ord
  from l group by all
)
select brand, carrier, carrier_display_name, payment_method,
       'transaction_financial_date' as report_date_type, report_date,
       cast(ship as bigint) as shipments,
       total / 100.0 as total_revenue, item / 100.0 as item_revenue, ins / 100.0 as insurance_revenue,
       disc / 100.0 as total_discount, cogs / 100.0 as cogs, (total - cogs) / 100.0 as gross_profit,
       case when ship = 0 then 0.0 else total / ship / 100.0 end as asv,
       fee / 100.0 as assessorials,
       cast(case when net > 0 then ord else 0 end as bigint) as orders,
       case when net > 0 then net / 100.0 else 0.0 end as order_amount,
       case when net > 0 and ord > 0 then (net / 100.0) / ord else null end as aov
from g
