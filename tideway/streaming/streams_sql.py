"""Plain-SQL statements (DuckDB dialect) of what the streams hold once every landed row has arrived.

A stream's final state must equal the batch job over the same rows, so these
restate the batch results in the streams' column shapes.
"""

from __future__ import annotations

from tideway.plans.attribution_sql import VISITOR_MILESTONES
from tideway.plans.events_sql import UNIFIED_CTE
from tideway.plans.ledger_sql import CLEAN_LEDGER_CTE, _KPI_SELECT, _kpis

STREAM_WEB_EVENTS = f"""with {UNIFIED_CTE}
select feed, id, loaded_at, timestamp_utc, anonymous_id, user_id, event, brand, channel, source from unified"""

STREAM_VISITOR_MILESTONES = f"""select anonymous_id, brand, unq_users, user_id, first_event_at, first_sign_up_at,
       first_purchase_at, total_rs_revenue from ({VISITOR_MILESTONES})"""

STREAM_FINANCE_DAILY = f"""with {CLEAN_LEDGER_CTE}
select {_KPI_SELECT} from ({_kpis('transaction_financial_date')})"""
