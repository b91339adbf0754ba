"""The reorder-policy backtests stated as a recursive SQL query.

The recursion carries the replay's three-number state (stock, quantity on
order, due row) from one row of a series to the next, for every series
and policy at once.
"""

from shelfwise.plans.inventory_sql import POSITION_CTE

KEYED = "store_id IS NOT NULL AND product_id IS NOT NULL"

ACCEPTED = """lead_time_days IS NOT NULL AND lead_time_days >= 1
  AND safety_stock_factor IS NOT NULL AND holding_cost IS NOT NULL
  AND stockout_cost IS NOT NULL AND order_cost IS NOT NULL
  AND (initial_inventory IS NULL OR initial_inventory >= 0)"""


def _step(stock: str, q: str, due: str) -> str:
    """Column expressions of one replayed row from the incoming state."""
    s1 = f"({stock} - least({stock}, r.demand))"
    place = f"({q} = 0 AND {s1} < trunc((p.sf * r.forecast) * p.lt))"
    qty = "CAST(trunc(greatest(1.0, (r.forecast * p.lt) * p.sf)) AS BIGINT)"
    q1 = f"(CASE WHEN {place} THEN {qty} ELSE {q} END)"
    due1 = f"(CASE WHEN {place} THEN r.seq + p.lt ELSE {due} END)"
    arrive = f"({q1} > 0 AND {due1} = r.seq)"
    return f"""r.store_id, r.product_id, p.policy_id, r.seq, r.date, r.demand, r.forecast,
      {stock} AS start_inventory, least({stock}, r.demand) AS sales,
      greatest(0, r.demand - {stock}) AS stockout_qty,
      CASE WHEN {place} THEN {qty} ELSE 0 END AS order_qty,
      {s1} + CASE WHEN {arrive} THEN {q1} ELSE 0 END AS ending_inventory,
      CASE WHEN {arrive} THEN 0 ELSE {q1} END AS open_qty,
      {due1} AS due,
      p.hc, p.sc, p.oc"""


def _ledger_steps(policies: str) -> str:
    return f"""WITH RECURSIVE {POSITION_CTE},
series_rows AS (
  SELECT store_id, product_id, seq, date, units_sold AS demand, forecast, inventory_level
  FROM position WHERE {KEYED}
),
params AS ({policies}),
steps AS (
  SELECT {_step("coalesce(p.initial_inventory, r.inventory_level)", "0", "-1")}
  FROM series_rows r CROSS JOIN params p WHERE r.seq = 0
  UNION ALL
  SELECT {_step("s.ending_inventory", "s.open_qty", "s.due")}
  FROM steps s
  JOIN series_rows r
    ON r.store_id = s.store_id AND r.product_id = s.product_id AND r.seq = s.seq + 1
  JOIN params p ON p.policy_id = s.policy_id
),
costed AS (
  SELECT *, ending_inventory * hc AS holding_cost, stockout_qty * sc AS stockout_cost,
         CASE WHEN order_qty > 0 THEN oc ELSE 0.0 END AS order_cost
  FROM steps
)"""


DEFAULT_POLICY = """SELECT CAST(1 AS BIGINT) AS policy_id, CAST(2 AS BIGINT) AS lt,
  CAST(1.2 AS DOUBLE) AS sf, CAST(0.1 AS DOUBLE) AS hc, CAST(1.0 AS DOUBLE) AS sc,
  CAST(10.0 AS DOUBLE) AS oc, CAST(NULL AS BIGINT) AS initial_inventory"""

GRID_POLICIES = f"""SELECT policy_id, CAST(lead_time_days AS BIGINT) AS lt,
  CAST(safety_stock_factor AS DOUBLE) AS sf, CAST(holding_cost AS DOUBLE) AS hc,
  CAST(stockout_cost AS DOUBLE) AS sc, CAST(order_cost AS DOUBLE) AS oc, initial_inventory
  FROM reorder_policies WHERE {ACCEPTED}"""

REPLENISHMENT_LEDGER_SQL = _ledger_steps(DEFAULT_POLICY) + """
SELECT store_id, product_id, seq, date, demand, forecast, start_inventory, sales, stockout_qty,
       order_qty, ending_inventory, holding_cost, stockout_cost, order_cost,
       holding_cost + stockout_cost + order_cost AS total_cost
FROM costed
"""

REPLENISHMENT_SUMMARY_SQL = _ledger_steps(DEFAULT_POLICY) + """
SELECT store_id, product_id, sum(holding_cost + stockout_cost + order_cost) AS total_cost,
       CAST(sum(stockout_qty) AS BIGINT) AS total_stockout,
       CAST(count(*) FILTER (WHERE order_qty > 0) AS BIGINT) AS orders_placed
FROM costed GROUP BY store_id, product_id
"""

LEDGER_PREVIEW_SQL = _ledger_steps(DEFAULT_POLICY) + f""",
first_series AS (
  SELECT store_id, min(product_id) AS product_id FROM store_daily
  WHERE {KEYED} AND store_id = (SELECT min(store_id) FROM store_daily WHERE {KEYED})
  GROUP BY store_id
)
SELECT c.seq, c.date, c.demand, c.forecast, c.start_inventory, c.sales, c.stockout_qty,
       c.order_qty, c.ending_inventory, c.holding_cost, c.stockout_cost, c.order_cost,
       c.holding_cost + c.stockout_cost + c.order_cost AS total_cost
FROM costed c JOIN first_series f ON c.store_id = f.store_id AND c.product_id = f.product_id
WHERE c.seq < 50
"""

GRID_CTE = _ledger_steps(GRID_POLICIES) + """,
grid AS (
  SELECT store_id, product_id, policy_id,
         sum(holding_cost + stockout_cost + order_cost) AS total_cost,
         CAST(sum(stockout_qty) AS BIGINT) AS total_stockout,
         CAST(count(*) FILTER (WHERE order_qty > 0) AS BIGINT) AS orders_placed
  FROM costed GROUP BY store_id, product_id, policy_id
)"""

REPLENISHMENT_POLICY_GRID_SQL = GRID_CTE + "\nSELECT * FROM grid\n"

BEST_POLICY_PER_SERIES_SQL = GRID_CTE + """
SELECT store_id, product_id, policy_id, total_cost, total_stockout, orders_placed
FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id, product_id
                               ORDER BY round(total_cost, 6), policy_id) AS rn
  FROM grid)
WHERE rn = 1
"""

POLICY_GRID_CHAIN_TOTALS_SQL = GRID_CTE + f"""
SELECT p.policy_id, CAST(count(g.policy_id) AS BIGINT) AS series,
       coalesce(sum(g.total_cost), 0.0) AS total_cost,
       CAST(coalesce(sum(g.total_stockout), 0) AS BIGINT) AS total_stockout,
       CAST(coalesce(sum(g.orders_placed), 0) AS BIGINT) AS orders_placed
FROM reorder_policies p LEFT JOIN grid g ON g.policy_id = p.policy_id
WHERE {ACCEPTED.replace("lead_time_days", "p.lead_time_days")}
GROUP BY p.policy_id
"""

VALIDATE_POLICIES_SQL = """
SELECT policy_id,
       CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason
FROM (
  SELECT policy_id,
         CASE WHEN lead_time_days IS NULL OR lead_time_days < 1 THEN 'lead_time'
              WHEN safety_stock_factor IS NULL OR holding_cost IS NULL
                   OR stockout_cost IS NULL OR order_cost IS NULL THEN 'missing_parameter'
              WHEN initial_inventory < 0 THEN 'negative_opening_stock' END AS reason
  FROM reorder_policies)
"""

CHEAPEST_POLICY_BY_LEAD_TIME_SQL = GRID_CTE + """
SELECT store_id, product_id, lead_time_days, policy_id, total_cost, total_stockout,
       orders_placed
FROM (
  SELECT g.*, p.lead_time_days,
         row_number() OVER (PARTITION BY g.store_id, g.product_id, p.lead_time_days
                            ORDER BY round(g.total_cost, 6), g.policy_id) AS rn
  FROM grid g JOIN reorder_policies p ON p.policy_id = g.policy_id)
WHERE rn = 1
"""
