-- uses: gated_orders
-- Daily order volume after every landing date that changed it, from the orders' first and second landings.
, ranked AS (
  SELECT *, row_number() OVER w AS place, lead(landing_date) OVER w AS next_landing
  FROM tagged WINDOW w AS (PARTITION BY order_id ORDER BY landing_date)
), counted AS (
  SELECT order_date, landing_date AS starts, next_landing AS ends, order_amount
  FROM ranked
  WHERE place = 1 AND list_filter(reason_codes, lambda c: c <> 'DUPLICATE_ORDER_ID') = []
    AND (next_landing IS NULL OR next_landing > landing_date)
), changes AS (
  SELECT order_date, starts AS landing_date, 1 AS added, 0 AS withdrawn FROM counted
  UNION ALL
  SELECT order_date, ends, 0, 1 FROM counted WHERE ends IS NOT NULL
)
SELECT c.order_date, c.landing_date, CAST(SUM(added) AS BIGINT) AS added_orders, CAST(SUM(withdrawn) AS BIGINT) AS withdrawn_orders,
       (SELECT COUNT(*) FROM counted o WHERE o.order_date = c.order_date AND starts <= c.landing_date
                                         AND (ends IS NULL OR ends > c.landing_date)) AS order_count,
       coalesce((SELECT round(SUM(order_amount), 2) FROM counted o WHERE o.order_date = c.order_date AND starts <= c.landing_date
                                         AND (ends IS NULL OR ends > c.landing_date)), 0.0) AS gross_revenue
FROM changes c GROUP BY c.order_date, c.landing_date
