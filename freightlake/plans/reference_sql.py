"""Reference SQL (DuckDB dialect) stating what each query returns.

Each constant is a complete statement over views named after the landed
tables (``order_feed``, ``tracking_events``, ...), at the default load date
2026-07-08 and run time 2026-07-08 06:00:00. The tests run them in DuckDB and
compare with the Spark queries. They are written independently of the Spark
code: shared definitions are the common table expressions below.
"""

from __future__ import annotations

A = "TIMESTAMP '2026-07-08 06:00:00'"
L = "DATE '2026-07-08'"
D = "DATE '2026-06-30'"


def _ts(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?') "
            f"THEN TRY_CAST(replace({col}, 'T', ' ') AS TIMESTAMP) END")


def std(col: str, vocab: dict[str, tuple[str, ...]]) -> str:
    whens = " ".join(
        f"WHEN upper({col}) IN ({', '.join(repr(s) for s in spellings)}) THEN '{std}'"
        for std, spellings in vocab.items())
    return f"CASE {whens} ELSE 'UNKNOWN' END"


ORDER_VOCABULARY = {
    "SHIPPED": ("SHIPPED", "SHP", "S", "DISPATCHED"),
    "DELIVERED": ("DELIVERED", "DEL", "D"),
    "IN_TRANSIT": ("IN_TRANSIT", "INTRANSIT", "IT", "IN TRANSIT"),
    "PENDING": ("PENDING", "PND", "P"),
    "CANCELLED": ("CANCELLED", "CANCELED", "CAN"),
}
_EVENT_VOCAB = {
    "PICKED_UP": ("PICKED_UP", "PICKUP"),
    "IN_TRANSIT": ("IN_TRANSIT", "INTRANSIT"),
    "OUT_FOR_DELIVERY": ("OUT_FOR_DEL",),
    "DELIVERED": ("DELIVERED", "DEL"),
    "FAILED_DELIVERY": ("FAILED_DEL",),
}


def half_away(num: str, den: str) -> str:
    """round(num/den) half away from zero on integers."""
    return f"(sign({num}) * sign({den}) * ((2 * abs({num}) + abs({den})) // (2 * abs({den}))))"


def _pct(part: str, whole: str, prec: int = 5) -> str:
    return (f"CASE WHEN {whole} = 0 THEN NULL ELSE CAST({half_away(f'CAST({part} AS HUGEINT) * 10000', whole)} "
            f"AS DECIMAL(38,0)) / 100 END::DECIMAL({prec},2)")


def _mean2(h_sum: str, n: str, prec: int) -> str:
    return f"CASE WHEN {n} = 0 THEN NULL ELSE (CAST({half_away(h_sum, n)} AS DECIMAL(38,0)) / 100)::DECIMAL({prec},2) END"


def orders_cte(a: str = A, load: str = L) -> str:
    """Cleansed-order CTEs at run time ``a`` and load date ``load`` (SQL literals)."""
    return ORDERS_CTE_TEMPLATE.replace("{A}", a).replace("{L}", load)


ORDERS_CTE_TEMPLATE = f"""
landed_orders AS (SELECT * FROM order_feed WHERE landed_at <= {{A}}),
parsed_orders AS (
  SELECT *, {_ts('order_placed_at')} AS p_placed, {_ts('expected_delivery')} AS p_expected,
         {_ts('event_timestamp')} AS p_event
  FROM landed_orders),
valid_orders AS (
  SELECT * FROM parsed_orders
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
    AND warehouse_id IS NOT NULL AND order_status IS NOT NULL AND p_placed IS NOT NULL),
newest_orders AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
      p_event DESC NULLS LAST, order_updated_at DESC NULLS LAST, landed_at DESC NULLS LAST,
      landing_run DESC NULLS LAST, order_status DESC NULLS LAST, customer_id DESC NULLS LAST,
      product_id DESC NULLS LAST, warehouse_id DESC NULLS LAST, order_placed_at DESC NULLS LAST,
      expected_delivery DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
      promo_code DESC NULLS LAST, customer_segment DESC NULLS LAST) AS rn
    FROM valid_orders) WHERE rn = 1),
silver_orders AS (
  SELECT order_id, customer_id, product_id, warehouse_id, order_status,
         {std('order_status', ORDER_VOCABULARY)} AS order_status_std,
         p_placed AS order_placed_at, p_expected AS expected_delivery, p_event AS event_timestamp,
         order_updated_at, quantity, unit_price, promo_code, customer_segment, {{L}} AS load_date,
         ({std('order_status', ORDER_VOCABULARY)} IN ('PENDING', 'IN_TRANSIT', 'SHIPPED')
          AND (CAST(floor(epoch({{A}})) AS BIGINT) - CAST(floor(epoch(p_placed)) AS BIGINT)) / 3600.0 > 48)
           AS sla_breach_flag
  FROM newest_orders)"""

ORDERS_CTE = orders_cte()

SILVER_ORDERS_SQL = f"WITH {ORDERS_CTE} SELECT * FROM silver_orders"

ORDERS_AT_RISK_SQL = f"""WITH {ORDERS_CTE}
SELECT *, (CAST(floor(epoch({A})) AS BIGINT) - CAST(floor(epoch(order_placed_at)) AS BIGINT)) / 3600.0
         AS hours_since_order, {A} AS at_risk_logged_at
FROM silver_orders WHERE sla_breach_flag"""

ORDERS_QUARANTINE_SQL = f"""WITH {ORDERS_CTE}
SELECT order_id, customer_id, product_id, warehouse_id, order_status, order_placed_at, expected_delivery,
       event_timestamp, order_updated_at, quantity, unit_price, promo_code, customer_segment,
       CASE WHEN order_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR warehouse_id IS NULL
                 OR order_status IS NULL OR order_placed_at IS NULL THEN 'missing_mandatory_field'
            ELSE 'unparseable_order_placed_at' END AS quarantine_reason,
       {A} AS quarantine_ts
FROM parsed_orders
WHERE NOT (order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
           AND warehouse_id IS NOT NULL AND order_status IS NOT NULL AND p_placed IS NOT NULL)"""

ORDERS_RUN_METRICS_SQL = f"""WITH {ORDERS_CTE},
c AS (SELECT (SELECT count(*) FROM landed_orders) AS rows_read, (SELECT count(*) FROM valid_orders) AS rows_valid,
             (SELECT count(*) FROM silver_orders) AS rows_written,
             (SELECT count(*) FROM silver_orders WHERE sla_breach_flag) AS rows_at_risk)
SELECT rows_read, rows_valid, rows_read - rows_valid AS rows_rejected, rows_valid - rows_written AS rows_deduplicated,
       rows_written, rows_at_risk FROM c"""

DEDUPE_ORDER_EVENTS_SQL = f"""WITH landed_orders AS (SELECT *, {_ts('event_timestamp')} AS p_event FROM order_feed
                       WHERE landed_at <= {A}),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id, p_event ORDER BY order_updated_at DESC NULLS LAST,
        landed_at DESC NULLS LAST, landing_run DESC NULLS LAST, order_status DESC NULLS LAST) AS rn,
        count(*) OVER (PARTITION BY order_id, p_event) AS rows_merged FROM landed_orders)
SELECT order_id, p_event AS event_timestamp, order_status, order_updated_at, landing_run, rows_merged
FROM r WHERE rn = 1"""

ORDER_STATUS_VOCABULARY_SQL = f"""SELECT order_status, {std('order_status', ORDER_VOCABULARY)} AS order_status_std,
       count(*) AS rows FROM order_feed WHERE landed_at <= {A} GROUP BY order_status"""

EVENT_TYPE_VOCABULARY_SQL = f"""SELECT event_type, {std('event_type', _EVENT_VOCAB)} AS event_type_std,
       count(*) AS rows FROM tracking_events WHERE landed_at <= {A} GROUP BY event_type"""

CARRIER_CTE = f"""
dim_carrier AS (
  SELECT carrier_id, carrier_name, carrier_type, region, contact_email, contact_phone, {L} AS last_updated
  FROM (SELECT *, row_number() OVER (PARTITION BY carrier_id ORDER BY landed_at DESC, landing_run DESC) AS rn
        FROM carrier_extract WHERE landed_at <= {A}) WHERE rn = 1)"""

DIM_CARRIER_SCD1_SQL = f"WITH {CARRIER_CTE} SELECT * FROM dim_carrier"

SHIPMENTS_CTE = f"""{CARRIER_CTE},
events AS (
  SELECT shipment_id, order_id, carrier_id, {std('event_type', _EVENT_VOCAB)} AS event_type_std,
         {_ts('event_timestamp')} AS event_timestamp, location, carrier_zone
  FROM tracking_events WHERE landed_at <= {A}),
ms AS (
  SELECT shipment_id, pickup_ts, delivery_ts, delivered_scans,
    CASE WHEN pickup_ts IS NULL OR delivery_ts IS NULL THEN NULL ELSE
      (CAST({half_away('(CAST(floor(epoch(delivery_ts)) AS BIGINT) - CAST(floor(epoch(pickup_ts)) AS BIGINT))', '864')}
       AS DECIMAL(38,0)) / 100)::DECIMAL(8,2) END AS transit_days
  FROM (SELECT shipment_id,
          min(CASE WHEN event_type_std = 'PICKED_UP' THEN event_timestamp END) AS pickup_ts,
          max(CASE WHEN event_type_std = 'DELIVERED' THEN event_timestamp END) AS delivery_ts,
          count(*) FILTER (WHERE event_type_std = 'DELIVERED') AS delivered_scans
        FROM events WHERE shipment_id IS NOT NULL GROUP BY shipment_id)),
milestones AS (SELECT *, coalesce(transit_days > 5, false) AS sla_breached FROM ms),
silver_shipments AS (
  SELECT e.shipment_id, e.order_id, e.carrier_id, c.carrier_name, c.carrier_type, c.region, e.event_type_std,
         e.event_timestamp, e.location, e.carrier_zone, m.pickup_ts, m.delivery_ts, m.transit_days,
         coalesce(m.sla_breached, false) AS sla_breached, {L} AS load_date
  FROM events e LEFT JOIN milestones m ON e.shipment_id = m.shipment_id
  LEFT JOIN dim_carrier c ON e.carrier_id = c.carrier_id),
delivered AS (
  SELECT *, CAST(strftime(event_timestamp, '%Y%m%d') AS INTEGER) AS date_key,
         year(event_timestamp) AS year, month(event_timestamp) AS month
  FROM silver_shipments WHERE event_type_std = 'DELIVERED')"""

SILVER_SHIPMENTS_SQL = f"WITH {SHIPMENTS_CTE} SELECT * FROM silver_shipments"

SHIPMENT_MILESTONES_SQL = f"""WITH {SHIPMENTS_CTE}
SELECT shipment_id, pickup_ts, delivery_ts, transit_days, sla_breached, delivered_scans FROM milestones"""

SHIPMENTS_RUN_METRICS_SQL = f"""WITH {SHIPMENTS_CTE}
SELECT count(*) AS rows_read, count(*) AS rows_written,
       count(*) FILTER (WHERE event_type_std = 'DELIVERED') AS delivered_rows,
       count(*) FILTER (WHERE event_type_std = 'DELIVERED' AND sla_breached) AS breached_rows,
       count(*) FILTER (WHERE event_type_std = 'UNKNOWN') AS unknown_type_rows
FROM silver_shipments"""

SLA_MEASURES = f"""count(*) AS total_deliveries,
       count(*) FILTER (WHERE NOT sla_breached) AS on_time_deliveries,
       {_mean2('sum(CAST(transit_days * 100 AS BIGINT))', 'count(transit_days)', 8)} AS avg_transit_days,
       {_pct('count(*) FILTER (WHERE NOT sla_breached)', 'count(*)')} AS sla_compliance_rate"""

KPI_SLA_COMPLIANCE_SQL = f"""WITH {SHIPMENTS_CTE}
SELECT year, month, carrier_id, carrier_name, region, {SLA_MEASURES}
FROM delivered GROUP BY year, month, carrier_id, carrier_name, region"""

DAILY_SLA_COMPLIANCE_SQL = f"""WITH {SHIPMENTS_CTE}
SELECT date_key, carrier_id, carrier_name, region, {SLA_MEASURES}
FROM delivered GROUP BY date_key, carrier_id, carrier_name, region"""

SCORECARD_CTE = f"""{SHIPMENTS_CTE},
kpi AS (SELECT year, month, carrier_id, carrier_name, region, {SLA_MEASURES}
        FROM delivered GROUP BY year, month, carrier_id, carrier_name, region),
g AS (SELECT carrier_id, carrier_name,
             sum(CAST(sla_compliance_rate * 100 AS BIGINT)) AS rate_h, count(sla_compliance_rate) AS rate_n,
             sum(CAST(avg_transit_days * 100 AS BIGINT)) AS tr_h, count(avg_transit_days) AS tr_n,
             sum(total_deliveries) AS total_deliveries
      FROM kpi GROUP BY carrier_id, carrier_name),
scorecard AS (
  SELECT carrier_id, carrier_name, {_mean2('rate_h', 'rate_n', 5)} AS avg_on_time_rate,
         {_mean2('tr_h', 'tr_n', 8)} AS avg_transit_days, CAST(total_deliveries AS BIGINT) AS total_deliveries,
         CAST(rank() OVER (ORDER BY CAST(rate_h AS DOUBLE) / rate_n DESC NULLS LAST) AS INTEGER) AS performance_rank
  FROM g)"""

KPI_CARRIER_SCORECARD_SQL = f"WITH {SCORECARD_CTE} SELECT * FROM scorecard"

CARRIER_COMPARISON_SQL = f"""WITH {SCORECARD_CTE}
SELECT carrier_id, carrier_name, avg_on_time_rate, avg_transit_days, total_deliveries, performance_rank,
       CASE WHEN avg_on_time_rate >= 95 THEN 'GREEN' WHEN avg_on_time_rate >= 85 THEN 'AMBER' ELSE 'RED' END
         AS performance_status
FROM scorecard ORDER BY performance_rank, carrier_id"""

TRANSIT_ANALYSIS_SQL = f"""WITH {SHIPMENTS_CTE}
SELECT carrier_name, region, count(shipment_id) AS total_shipments,
       CASE WHEN count(transit_days) > 0 THEN sum(CAST(transit_days * 100 AS BIGINT))::DOUBLE / count(transit_days) / 100.0 END
         AS avg_transit_days,
       count(*) FILTER (WHERE NOT sla_breached) AS on_time, count(*) FILTER (WHERE sla_breached) AS breached,
       {_pct('count(*) FILTER (WHERE NOT sla_breached)', 'count(shipment_id)', 7)} AS on_time_pct
FROM delivered GROUP BY carrier_name, region ORDER BY on_time_pct NULLS FIRST, carrier_name, region"""

CARRIER_ZONE_PERFORMANCE_SQL = f"""WITH {SHIPMENTS_CTE}
SELECT carrier_id, carrier_zone, count(*) AS deliveries,
       {_pct('count(*) FILTER (WHERE NOT sla_breached)', 'count(*)')} AS on_time_rate,
       CASE WHEN count(transit_days) > 0 THEN sum(CAST(transit_days * 100 AS BIGINT))::DOUBLE / count(transit_days) / 100.0 END
         AS avg_transit_days
FROM delivered GROUP BY carrier_id, carrier_zone"""

INVENTORY_CTE = f"""
silver_inventory AS (
  SELECT product_id, warehouse_id, snapshot_date, opening_stock, units_received, units_dispatched, stock_on_hand,
         reorder_threshold, updated_at, opening_stock + units_received - units_dispatched AS closing_stock,
         {L} AS load_date
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id, snapshot_date
                                     ORDER BY updated_at DESC, landed_at DESC) AS rn
        FROM stock_snapshots WHERE landed_at <= {A}) WHERE rn = 1)"""

SILVER_INVENTORY_SQL = f"WITH {INVENTORY_CTE} SELECT * FROM silver_inventory"


def _scd2_cte(name: str, entity: str, key: str, cols: tuple[str, ...], tracked: tuple[str, ...],
              untracked: tuple[str, ...], choice: tuple[str, ...]) -> str:
    choice_order = ", ".join(f"{c} DESC NULLS LAST" for c in choice)
    tr_diff = " OR ".join(f"{c} IS DISTINCT FROM prev_{c}" for c in tracked)
    lag_cols = ", ".join(f"lag({c}) OVER w AS prev_{c}" for c in tracked)
    cur_cols = ", ".join(f"first_value({c}) OVER (PARTITION BY {key}, version ORDER BY batch_ts) AS cur_{c}"
                         for c in untracked)
    un_diff = " OR ".join(f"{c} IS DISTINCT FROM cur_{c}" for c in untracked)
    return f"""
{name}_batch AS (
  SELECT {key}, landing_run, batch_ts, CAST(batch_ts AS DATE) AS batch_date, {', '.join(cols)} FROM (
    SELECT *, max(landed_at) OVER (PARTITION BY {key}, landing_run) AS batch_ts,
           row_number() OVER (PARTITION BY {key}, landing_run ORDER BY {choice_order}) AS rn
    FROM master_records WHERE landed_at <= {A} AND entity_type = '{entity}' AND {key} IS NOT NULL) WHERE rn = 1),
{name}_seq1 AS (
  SELECT *, {lag_cols}, row_number() OVER w AS pos FROM {name}_batch
  WINDOW w AS (PARTITION BY {key} ORDER BY batch_ts, landing_run)),
{name}_seq2 AS (
  SELECT *, (pos = 1 OR {tr_diff}) AS opens FROM {name}_seq1),
{name}_seq3 AS (
  SELECT *, sum(CASE WHEN opens THEN 1 ELSE 0 END) OVER (PARTITION BY {key} ORDER BY batch_ts, landing_run
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version FROM {name}_seq2),
{name}_seq AS (
  SELECT *, {cur_cols},
    CASE WHEN pos = 1 THEN 'new' WHEN {tr_diff} THEN 'changed' END AS kind0 FROM {name}_seq3),
{name}_classes AS (
  SELECT landing_run, '{entity}' AS entity, {key} AS natural_key,
         coalesce(kind0, CASE WHEN {un_diff} THEN 'ignored' ELSE 'unchanged' END) AS change_kind
  FROM {name}_seq),
{name}_dim AS (
  SELECT {key}, {', '.join(cols)}, batch_date AS start_date,
         lead(batch_date) OVER (PARTITION BY {key} ORDER BY batch_ts, landing_run) AS end_date
  FROM {name}_seq WHERE opens),
{name}_current AS (SELECT * FROM {name}_dim WHERE end_date IS NULL)"""


CUSTOMER_CTE = _scd2_cte("cust", "customer", "customer_id", ("customer_name", "email", "city", "loyalty_tier"),
                         ("city", "loyalty_tier"), ("customer_name", "email"),
                         ("loyalty_tier", "city", "customer_name", "email"))
PRODUCT_CTE = _scd2_cte("prod", "product", "product_id", ("product_name", "category", "sub_category", "unit_price"),
                        ("category", "unit_price"), ("product_name", "sub_category"),
                        ("category", "unit_price", "product_name", "sub_category"))

MASTER_CHANGE_CLASSES_SQL = f"""WITH {CUSTOMER_CTE}, {PRODUCT_CTE}
SELECT * FROM cust_classes UNION ALL SELECT * FROM prod_classes"""

WAREHOUSE_CTE = """
dim_wh AS (
  SELECT warehouse_id, warehouse_name, city, region, country, is_active FROM (
    SELECT *, row_number() OVER (PARTITION BY warehouse_id ORDER BY updated_at DESC NULLS LAST,
      warehouse_name DESC NULLS LAST, city DESC NULLS LAST, region DESC NULLS LAST, country DESC NULLS LAST,
      is_active DESC NULLS LAST) AS rn FROM warehouse_list) WHERE rn = 1)"""

CALENDAR_CTE = """
cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
         strftime(d, '%A') AS day_of_week
  FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d))"""

FACT_ORDERS_CTE = f"""{ORDERS_CTE}, {CUSTOMER_CTE}, {PRODUCT_CTE}, {WAREHOUSE_CTE}, {CALENDAR_CTE},
fo AS (
  SELECT o.order_id, o.customer_id, o.product_id, o.warehouse_id,
         CAST(strftime(o.order_placed_at, '%Y%m%d') AS INTEGER) AS date_key,
         year(o.order_placed_at) AS year, month(o.order_placed_at) AS month, o.quantity, o.unit_price,
         CAST(o.quantity * o.unit_price AS DECIMAL(14,2)) AS order_value, o.order_status_std, o.sla_breach_flag,
         w.region AS wh_region, w.warehouse_name, w.warehouse_id IS NOT NULL AS has_wh
  FROM silver_orders o LEFT JOIN dim_wh w ON o.warehouse_id = w.warehouse_id)"""

KPI_FULFILMENT_CTE = f"""{FACT_ORDERS_CTE},
kpi_ff AS (
  SELECT year, month, wh_region AS region, count(*) AS total_orders,
         count(*) FILTER (WHERE order_status_std = 'DELIVERED') AS fulfilled_orders,
         (sum(CAST(order_value * 100 AS HUGEINT)) / 100)::DECIMAL(16,2) AS total_order_value,
         sum(CAST(order_value * 100 AS HUGEINT)) AS vh,
         {half_away("CAST(count(*) FILTER (WHERE order_status_std = 'DELIVERED') AS HUGEINT) * 10000", 'count(*)')} AS rh
  FROM fo GROUP BY year, month, wh_region),
kpi_fulfilment AS (
  SELECT year, month, region, total_orders, fulfilled_orders, total_order_value,
         (CAST(rh AS DECIMAL(38,0)) / 100)::DECIMAL(5,2) AS fulfilment_rate,
         (CAST({half_away('vh * (10000 - rh)', '10000')} AS DECIMAL(38,0)) / 100)::DECIMAL(16,2) AS revenue_at_risk
  FROM kpi_ff)"""

KPI_FULFILMENT_RATE_SQL = f"WITH {KPI_FULFILMENT_CTE} SELECT * FROM kpi_fulfilment"

MONTHLY_FULFILMENT_SQL = f"""WITH {KPI_FULFILMENT_CTE}
SELECT year, month, region, total_orders, fulfilled_orders, fulfilment_rate, revenue_at_risk
FROM kpi_fulfilment ORDER BY year DESC, month DESC, region ASC"""

ORDER_STATUS_SUMMARY_SQL = f"""WITH {FACT_ORDERS_CTE}
SELECT order_status_std, count(*) AS orders, count(*) FILTER (WHERE sla_breach_flag) AS breaches
FROM fo GROUP BY order_status_std"""

DAILY_ORDER_VOLUME_SQL = f"""WITH {FACT_ORDERS_CTE}
SELECT c.full_date, c.day_of_week, count(f.order_id) AS order_count,
       CAST(sum(f.order_value) AS DECIMAL(24,2)) AS total_order_value, CAST(sum(f.quantity) AS BIGINT) AS total_units
FROM fo f JOIN cal c ON f.date_key = c.date_key
WHERE c.full_date >= CAST({A} AS DATE) - INTERVAL 30 DAY
GROUP BY c.full_date, c.day_of_week ORDER BY c.full_date DESC"""

AT_RISK_REPORT_SQL = f"""WITH {FACT_ORDERS_CTE}
SELECT f.order_id, cu.customer_name, cu.city, p.product_name, w.warehouse_name, w.region,
       c.full_date AS order_date, f.order_value, f.order_status_std
FROM fo f JOIN cust_current cu ON f.customer_id = cu.customer_id
JOIN prod_current p ON f.product_id = p.product_id
JOIN dim_wh w ON f.warehouse_id = w.warehouse_id
JOIN cal c ON f.date_key = c.date_key
WHERE f.sla_breach_flag AND f.order_status_std NOT IN ('DELIVERED', 'CANCELLED')
ORDER BY f.order_value DESC NULLS LAST, f.order_id"""

FACT_INVENTORY_CTE = f"""{INVENTORY_CTE}, {PRODUCT_CTE}, {WAREHOUSE_CTE},
fi AS (
  SELECT i.product_id, i.warehouse_id, CAST(strftime(i.snapshot_date, '%Y%m%d') AS INTEGER) AS date_key,
         i.stock_on_hand, i.reorder_threshold, i.units_received, i.units_dispatched,
         i.units_received - i.units_dispatched AS net_movement,
         i.stock_on_hand - i.reorder_threshold AS stock_vs_threshold,
         i.stock_on_hand < i.reorder_threshold AS below_reorder, i.snapshot_date AS load_date,
         p.product_id IS NOT NULL AS has_product, p.product_name, p.category,
         w.warehouse_id IS NOT NULL AS has_wh, w.warehouse_name, w.region
  FROM silver_inventory i LEFT JOIN prod_current p ON i.product_id = p.product_id
  LEFT JOIN dim_wh w ON i.warehouse_id = w.warehouse_id)"""

KPI_WAREHOUSE_STOCK_SQL = f"""WITH {FACT_INVENTORY_CTE}
SELECT warehouse_name, region, category, CAST(sum(stock_on_hand) AS BIGINT) AS total_stock,
       CAST(sum(reorder_threshold) AS BIGINT) AS total_threshold,
       count(*) FILTER (WHERE below_reorder) AS sku_below_reorder
FROM fi WHERE load_date = {D} GROUP BY warehouse_name, region, category"""

LOW_STOCK_REPORT_SQL = f"""WITH {FACT_INVENTORY_CTE}
SELECT product_id, warehouse_id, warehouse_name, region, product_name, category, stock_on_hand,
       reorder_threshold, stock_vs_threshold, units_received, units_dispatched
FROM fi WHERE load_date = {D} AND below_reorder AND has_product AND has_wh
ORDER BY stock_vs_threshold, product_id, warehouse_id"""

INVENTORY_TURNOVER_SQL = f"""WITH {FACT_INVENTORY_CTE},
g AS (SELECT category, CAST(sum(units_dispatched) AS BIGINT) AS total_dispatched,
             CASE WHEN count(stock_on_hand) > 0 THEN sum(stock_on_hand)::DOUBLE / count(stock_on_hand) END AS avg_stock
      FROM fi WHERE has_product GROUP BY category)
SELECT category, total_dispatched, avg_stock,
       CASE WHEN avg_stock = 0 THEN NULL ELSE round(total_dispatched::DOUBLE / avg_stock, 4) END AS turnover_ratio
FROM g ORDER BY turnover_ratio DESC NULLS LAST, category"""

STOCK_MOVEMENT_DAILY_SQL = f"""WITH {FACT_INVENTORY_CTE}
SELECT warehouse_id, date_key, CAST(sum(stock_on_hand) AS BIGINT) AS stock_level,
       CAST(sum(units_received) AS BIGINT) AS units_in, CAST(sum(units_dispatched) AS BIGINT) AS units_out,
       count(*) AS products
FROM fi GROUP BY warehouse_id, date_key"""

# Query name -> reference SQL.
REFERENCE_SQL: dict[str, str] = {
    "silver_orders": SILVER_ORDERS_SQL,
    "orders_at_risk": ORDERS_AT_RISK_SQL,
    "orders_quarantine": ORDERS_QUARANTINE_SQL,
    "orders_run_metrics": ORDERS_RUN_METRICS_SQL,
    "dedupe_order_events": DEDUPE_ORDER_EVENTS_SQL,
    "order_status_vocabulary": ORDER_STATUS_VOCABULARY_SQL,
    "event_type_vocabulary": EVENT_TYPE_VOCABULARY_SQL,
    "dim_carrier_scd1": DIM_CARRIER_SCD1_SQL,
    "silver_shipments": SILVER_SHIPMENTS_SQL,
    "shipment_milestones": SHIPMENT_MILESTONES_SQL,
    "shipments_run_metrics": SHIPMENTS_RUN_METRICS_SQL,
    "kpi_sla_compliance": KPI_SLA_COMPLIANCE_SQL,
    "daily_sla_compliance": DAILY_SLA_COMPLIANCE_SQL,
    "kpi_carrier_scorecard": KPI_CARRIER_SCORECARD_SQL,
    "carrier_comparison": CARRIER_COMPARISON_SQL,
    "transit_analysis": TRANSIT_ANALYSIS_SQL,
    "carrier_zone_performance": CARRIER_ZONE_PERFORMANCE_SQL,
    "silver_inventory": SILVER_INVENTORY_SQL,
    "master_change_classes": MASTER_CHANGE_CLASSES_SQL,
    "kpi_fulfilment_rate": KPI_FULFILMENT_RATE_SQL,
    "monthly_fulfilment": MONTHLY_FULFILMENT_SQL,
    "order_status_summary": ORDER_STATUS_SUMMARY_SQL,
    "daily_order_volume": DAILY_ORDER_VOLUME_SQL,
    "at_risk_report": AT_RISK_REPORT_SQL,
    "kpi_warehouse_stock": KPI_WAREHOUSE_STOCK_SQL,
    "low_stock_report": LOW_STOCK_REPORT_SQL,
    "inventory_turnover": INVENTORY_TURNOVER_SQL,
    "stock_movement_daily": STOCK_MOVEMENT_DAILY_SQL,
}


def _bronze_sql(table: str, source_system: str, cols: str) -> str:
    return (f"SELECT {cols}, landed_at AS ingestion_timestamp, '{source_system}' AS source_system, "
            f"landing_run AS pipeline_run_id FROM {table} WHERE landed_at <= {A}")


_ORDER_COLS = ("order_id, customer_id, product_id, warehouse_id, order_status, order_placed_at, expected_delivery, "
               "event_timestamp, order_updated_at, quantity, unit_price, promo_code, customer_segment")
_TRACKING_COLS = "shipment_id, order_id, carrier_id, event_type, event_timestamp, location, carrier_zone"
_STOCK_COLS = ("product_id, warehouse_id, snapshot_date, opening_stock, units_received, units_dispatched, "
               "stock_on_hand, reorder_threshold, updated_at")
_CARRIER_COLS = "carrier_id, carrier_name, carrier_type, region, contact_email, contact_phone"
_MASTER_COLS = ("entity_type, customer_id, customer_name, city, loyalty_tier, email, product_id, product_name, "
                "category, sub_category, unit_price")

BRONZE_ORDERS_SQL = _bronze_sql("order_feed", "orders", _ORDER_COLS)
BRONZE_TRACKING_SQL = _bronze_sql("tracking_events", "shipment_tracking", _TRACKING_COLS)
BRONZE_INVENTORY_SQL = _bronze_sql("stock_snapshots", "warehouse_inventory", _STOCK_COLS)
BRONZE_CARRIERS_SQL = _bronze_sql("carrier_extract", "carrier_master", _CARRIER_COLS)
BRONZE_MASTER_DATA_SQL = _bronze_sql("master_records", "master_data", _MASTER_COLS)

BRONZE_AUDIT_LOG_SQL = " UNION ALL ".join(
    f"SELECT '{s}' AS source_system, landing_run AS pipeline_run_id, max(landed_at) AS ingestion_timestamp, "
    f"'SUCCESS' AS status, count(*) AS records_written FROM {t} WHERE landed_at <= {A} GROUP BY landing_run"
    for t, s in (("order_feed", "orders"), ("tracking_events", "shipment_tracking"),
                 ("stock_snapshots", "warehouse_inventory"), ("carrier_extract", "carrier_master"),
                 ("master_records", "master_data")))

# Slots by repeated steps from the bucket of a source's earliest run.
RAW_RUN_GAPS_SQL = f"""WITH log AS ({BRONZE_AUDIT_LOG_SQL}),
s AS (SELECT source_system, ingestion_timestamp AS t, CASE source_system WHEN 'orders' THEN INTERVAL 4 HOUR
      WHEN 'shipment_tracking' THEN INTERVAL 1 DAY WHEN 'warehouse_inventory' THEN INTERVAL 1 DAY ELSE INTERVAL 7 DAY END AS step FROM log),
f AS (SELECT DISTINCT source_system, step, time_bucket(step, t, TIMESTAMP '2001-01-01 00:00:00') AS slot FROM s),
d AS (SELECT source_system, step, unnest(generate_series(min(slot) + step, {A}, step)) AS slot FROM f GROUP BY source_system, step)
SELECT source_system, slot AS slot_start, slot + step AS slot_end FROM d
WHERE slot + step <= {A} AND (source_system, slot) NOT IN (SELECT (source_system, slot) FROM f)"""

INCREMENTAL_ORDERS_EXTRACT_SQL = (f"SELECT {_ORDER_COLS}, landing_run FROM order_feed "
                                  "WHERE order_updated_at > TIMESTAMP '2026-06-01 00:00:00'")

REFERENCE_SQL.update({
    "bronze_orders": BRONZE_ORDERS_SQL,
    "bronze_tracking": BRONZE_TRACKING_SQL,
    "bronze_inventory": BRONZE_INVENTORY_SQL,
    "bronze_carriers": BRONZE_CARRIERS_SQL,
    "bronze_master_data": BRONZE_MASTER_DATA_SQL,
    "bronze_audit_log": BRONZE_AUDIT_LOG_SQL,
    "raw_run_gaps": RAW_RUN_GAPS_SQL,
    "incremental_orders_extract": INCREMENTAL_ORDERS_EXTRACT_SQL,
})

STOCK_RECONCILIATION_SQL = f"""WITH {INVENTORY_CTE},
r AS (SELECT *, lag(snapshot_date) OVER w AS prev_date, lag(closing_stock) OVER w AS prev_close
      FROM silver_inventory WINDOW w AS (PARTITION BY product_id, warehouse_id ORDER BY snapshot_date)),
k AS (SELECT *, CASE WHEN prev_date = snapshot_date - INTERVAL 1 DAY THEN prev_close END AS previous_closing FROM r),
f AS (SELECT *, CASE WHEN stock_on_hand IS NULL OR closing_stock IS NULL THEN 'unknown_stock'
                     WHEN stock_on_hand <> closing_stock THEN 'closing_mismatch' END AS stock,
             CASE WHEN opening_stock <> previous_closing THEN 'opening_gap' END AS gap FROM k)
SELECT product_id, warehouse_id, snapshot_date, opening_stock, previous_closing, units_received, units_dispatched,
       closing_stock, stock_on_hand,
       concat_ws(',', stock, gap) AS issues
FROM f WHERE stock IS NOT NULL OR gap IS NOT NULL"""

LATE_TRACKING_LINES_SQL = f"""WITH t AS (
  SELECT carrier_id, CAST(landed_at AS DATE) AS landing_date, {_ts('event_timestamp')} AS ev,
         CAST(floor(epoch(landed_at)) AS BIGINT) AS l_s FROM tracking_events WHERE landed_at <= {A}),
d AS (SELECT *, l_s - CAST(floor(epoch(ev)) AS BIGINT) AS lag_s FROM t)
SELECT carrier_id, landing_date, count(*) AS lines, count(*) FILTER (WHERE lag_s > 86400) AS late_lines,
       count(*) FILTER (WHERE ev IS NULL) AS untimed_lines, max(CASE WHEN lag_s > 86400 THEN lag_s END) AS max_delay_seconds
FROM d GROUP BY carrier_id, landing_date"""

REFERENCE_SQL.update({
    "stock_reconciliation": STOCK_RECONCILIATION_SQL,
    "late_tracking_lines": LATE_TRACKING_LINES_SQL,
})

_DAILY_CTE = f"""{KPI_FULFILMENT_CTE}, {SCORECARD_CTE}, {INVENTORY_CTE},
fi AS (
  SELECT i.snapshot_date AS load_date, i.stock_on_hand, i.reorder_threshold,
         i.stock_on_hand < i.reorder_threshold AS below_reorder, p.category, w.warehouse_name, w.region
  FROM silver_inventory i LEFT JOIN prod_current p ON i.product_id = p.product_id
  LEFT JOIN dim_wh w ON i.warehouse_id = w.warehouse_id),
wstock AS (SELECT warehouse_name, region, category FROM fi WHERE load_date = {D}
           GROUP BY warehouse_name, region, category)"""


def _counts(pairs: list[tuple[str, str]], column: str = "rows_written") -> str:
    return " UNION ALL ".join(f"SELECT '{name}' AS table_name, CAST(({q}) AS BIGINT) AS {column}" for name, q in pairs)


DAILY_REFRESH_SQL = f"""WITH {_DAILY_CTE}
{_counts([
    ("silver_orders", "SELECT count(*) FROM silver_orders"),
    ("orders_at_risk", "SELECT count(*) FROM silver_orders WHERE sla_breach_flag"),
    ("orders_quarantine", "SELECT (SELECT count(*) FROM landed_orders) - (SELECT count(*) FROM valid_orders)"),
    ("silver_shipments", "SELECT count(*) FROM silver_shipments"),
    ("silver_inventory", "SELECT count(*) FROM silver_inventory"),
    ("dim_customer_scd2", "SELECT count(*) FROM cust_dim"),
    ("dim_product_scd2", "SELECT count(*) FROM prod_dim"),
    ("dim_carrier_scd1", "SELECT count(*) FROM dim_carrier"),
    ("dim_warehouse", "SELECT count(*) FROM dim_wh"),
    ("dim_date", "SELECT count(*) FROM cal"),
    ("fact_orders", "SELECT count(*) FROM silver_orders"),
    ("fact_shipments", "SELECT count(*) FROM silver_shipments"),
    ("fact_inventory", "SELECT count(*) FROM silver_inventory"),
    ("kpi_sla_compliance", "SELECT count(*) FROM kpi"),
    ("kpi_carrier_scorecard", "SELECT count(*) FROM scorecard"),
    ("kpi_warehouse_stock", "SELECT count(*) FROM wstock"),
    ("kpi_fulfilment_rate", "SELECT count(*) FROM kpi_fulfilment"),
])}"""

ORDER_REFRESH_4H_SQL = f"""WITH {ORDERS_CTE}
{_counts([
    ("bronze_orders", "SELECT count(*) FROM landed_orders"),
    ("silver_orders", "SELECT count(*) FROM silver_orders"),
    ("orders_quarantine", "SELECT (SELECT count(*) FROM landed_orders) - (SELECT count(*) FROM valid_orders)"),
    ("orders_at_risk", "SELECT count(*) FROM silver_orders WHERE sla_breach_flag"),
])}"""

WEEKLY_DIMENSION_REFRESH_SQL = f"""WITH {CARRIER_CTE}, {CUSTOMER_CTE}, {PRODUCT_CTE}, {WAREHOUSE_CTE}
SELECT 'dim_carrier_scd1' AS table_name, count(*) AS rows, count(*) AS current_rows FROM dim_carrier
UNION ALL SELECT 'dim_customer_scd2', count(*), count(*) FILTER (WHERE end_date IS NULL) FROM cust_dim
UNION ALL SELECT 'dim_product_scd2', count(*), count(*) FILTER (WHERE end_date IS NULL) FROM prod_dim
UNION ALL SELECT 'dim_warehouse', count(*), count(*) FROM dim_wh"""

PUBLISH_GOLD_DIMENSIONS_SQL = f"""WITH {CARRIER_CTE}, {CUSTOMER_CTE}, {PRODUCT_CTE}, {WAREHOUSE_CTE}, {CALENDAR_CTE}
{_counts([
    ("dim_customer", "SELECT count(*) FROM cust_dim"),
    ("dim_product", "SELECT count(*) FROM prod_dim"),
    ("dim_carrier", "SELECT count(*) FROM dim_carrier"),
    ("dim_warehouse", "SELECT count(*) FROM dim_wh"),
    ("dim_date", "SELECT count(*) FROM cal"),
])}"""


def _slice_count(day: str, run_time: str) -> str:
    return f"(WITH {orders_cte(run_time, day)} SELECT count(*) FROM silver_orders)"


REPLACE_LOAD_DATE_SQL = " UNION ALL ".join(
    f"SELECT {day} AS load_date, CAST({_slice_count(day, a)} AS BIGINT) AS rows"
    for day, a in (("DATE '2026-06-28'", "TIMESTAMP '2026-06-28 06:00:00'"),
                   ("DATE '2026-06-29'", A),
                   ("DATE '2026-06-30'", "TIMESTAMP '2026-06-30 06:00:00'")))

REFERENCE_SQL.update({
    "daily_refresh": DAILY_REFRESH_SQL,
    "order_refresh_4h": ORDER_REFRESH_4H_SQL,
    "weekly_dimension_refresh": WEEKLY_DIMENSION_REFRESH_SQL,
    "publish_gold_dimensions": PUBLISH_GOLD_DIMENSIONS_SQL,
    "replace_load_date": REPLACE_LOAD_DATE_SQL,
})

ORDER_STATUS_TRANSITIONS_SQL = f"""WITH d AS ({DEDUPE_ORDER_EVENTS_SQL}),
s AS (SELECT order_id, event_timestamp, {std('order_status', ORDER_VOCABULARY)} AS status FROM d
      WHERE event_timestamp IS NOT NULL AND order_id IS NOT NULL),
k AS (SELECT *, lag(status) OVER w AS from_status, lag(event_timestamp) OVER w AS from_time FROM s
      WHERE status <> 'UNKNOWN' WINDOW w AS (PARTITION BY order_id ORDER BY event_timestamp)),
p AS (SELECT *, CASE status WHEN 'PENDING' THEN 1 WHEN 'SHIPPED' THEN 2 WHEN 'IN_TRANSIT' THEN 3 ELSE 4 END AS tp,
             CASE from_status WHEN 'PENDING' THEN 1 WHEN 'SHIPPED' THEN 2 WHEN 'IN_TRANSIT' THEN 3 ELSE 4 END AS fp
      FROM k WHERE from_status IS NOT NULL AND from_status <> status)
SELECT order_id, from_status, status AS to_status, from_time, event_timestamp AS to_time,
       CASE WHEN from_status IN ('DELIVERED', 'CANCELLED') THEN 'after_final' ELSE 'backward' END AS kind
FROM p WHERE from_status IN ('DELIVERED', 'CANCELLED') OR tp < fp"""

REFERENCE_SQL["order_status_transitions"] = ORDER_STATUS_TRANSITIONS_SQL


def _gold_sources() -> dict[str, str]:
    """Each reporting table's rows under its declared column names; a surrogate key reads 1 when
    the lookup finds a row and NULL when it misses, which is all its constraints depend on."""
    return {
        "dim_customer": "SELECT 1 AS customer_sk, customer_id, customer_name, email, city, loyalty_tier, start_date, "
                        "end_date, end_date IS NULL AS is_current FROM cust_dim",
        "dim_product": "SELECT 1 AS product_sk, product_id, product_name, category, sub_category, unit_price, "
                       "start_date, end_date, end_date IS NULL AS is_current FROM prod_dim",
        "dim_carrier": "SELECT * FROM dim_carrier",
        "dim_warehouse": "SELECT 1 AS warehouse_sk, * FROM dim_wh",
        "dim_date": "SELECT date_key, full_date, year(full_date) AS year, quarter(full_date) AS quarter, "
                    "month(full_date) AS month, strftime(full_date, '%B') AS month_name, "
                    "weekofyear(full_date) AS week, day_of_week, dayofweek(full_date) IN (0, 6) AS is_weekend FROM cal",
        "fact_shipments": "SELECT s.*, CASE WHEN cu.customer_id IS NOT NULL THEN 1 END AS customer_sk, "
                          "CASE WHEN p.product_id IS NOT NULL THEN 1 END AS product_sk, "
                          "CAST(strftime(s.event_timestamp, '%Y%m%d') AS INTEGER) AS date_key "
                          "FROM silver_shipments s LEFT JOIN silver_orders o ON s.order_id = o.order_id "
                          "LEFT JOIN cust_current cu ON o.customer_id = cu.customer_id "
                          "LEFT JOIN prod_current p ON o.product_id = p.product_id",
        "fact_orders": "SELECT f.*, CASE WHEN cu.customer_id IS NOT NULL THEN 1 END AS customer_sk, "
                       "CASE WHEN p.product_id IS NOT NULL THEN 1 END AS product_sk, "
                       f"CASE WHEN f.has_wh THEN 1 END AS warehouse_sk, {L} AS load_date FROM fo f "
                       "LEFT JOIN cust_current cu ON f.customer_id = cu.customer_id "
                       "LEFT JOIN prod_current p ON f.product_id = p.product_id",
        "fact_inventory": "SELECT *, CASE WHEN has_product THEN 1 END AS product_sk, "
                          "CASE WHEN has_wh THEN 1 END AS warehouse_sk FROM fi_full",
        "kpi_sla_compliance": "SELECT * FROM kpi",
        "kpi_carrier_scorecard": "SELECT * FROM scorecard",
        "kpi_warehouse_stock": "SELECT warehouse_name, region, category, sum(stock_on_hand) AS total_stock, "
                               "sum(reorder_threshold) AS total_threshold, "
                               "count(*) FILTER (WHERE below_reorder) AS sku_below_reorder "
                               f"FROM fi_full WHERE load_date = {D} GROUP BY warehouse_name, region, category",
        "kpi_fulfilment_rate": "SELECT * FROM kpi_fulfilment",
    }


def _gold_constraint_sql() -> str:
    from freightlake.plans.gold import GOLD_TABLES, PRIMARY_KEYS
    parts = []
    for table, cols in GOLD_TABLES.items():
        src = f"({_gold_sources()[table]})"
        for c in cols:
            if c.not_null:
                parts.append(f"SELECT '{table}' AS table_name, '{c.name}' AS column_name, 'not_null' AS rule, "
                             f"CAST(count(*) FILTER (WHERE {c.name} IS NULL) AS BIGINT) AS violations FROM {src}")
            if c.max_length is not None:
                parts.append(f"SELECT '{table}', '{c.name}', 'max_length', "
                             f"CAST(count(*) FILTER (WHERE length({c.name}) > {c.max_length}) AS BIGINT) FROM {src}")
        if table in PRIMARY_KEYS:
            k = PRIMARY_KEYS[table]
            parts.append(f"SELECT '{table}', '{k}', 'primary_key', CAST(coalesce(sum(n) FILTER (WHERE {k} IS NULL OR n > 1), 0) "
                         f"AS BIGINT) FROM (SELECT {k}, count(*) AS n FROM {src} GROUP BY {k})")
    fi_full = """fi_full AS (
  SELECT i.product_id, i.warehouse_id, CAST(strftime(i.snapshot_date, '%Y%m%d') AS INTEGER) AS date_key,
         i.stock_on_hand, i.reorder_threshold, i.units_received, i.units_dispatched,
         i.units_received - i.units_dispatched AS net_movement, i.stock_on_hand - i.reorder_threshold AS stock_vs_threshold,
         i.stock_on_hand < i.reorder_threshold AS below_reorder, i.snapshot_date AS load_date,
         p.product_id IS NOT NULL AS has_product, p.category, w.warehouse_id IS NOT NULL AS has_wh, w.warehouse_name, w.region
  FROM silver_inventory i LEFT JOIN prod_current p ON i.product_id = p.product_id
  LEFT JOIN dim_wh w ON i.warehouse_id = w.warehouse_id)"""
    return f"WITH {KPI_FULFILMENT_CTE}, {SCORECARD_CTE}, {INVENTORY_CTE}, {fi_full}\n" + "\nUNION ALL ".join(parts)


GOLD_CONSTRAINT_VIOLATIONS_SQL = _gold_constraint_sql()
REFERENCE_SQL["gold_constraint_violations"] = GOLD_CONSTRAINT_VIOLATIONS_SQL
