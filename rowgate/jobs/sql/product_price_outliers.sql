-- uses: gated_orders
-- Approved orders priced more than five times away from their product's median price.
, priced AS (SELECT order_id, product_id, unit_price FROM passed WHERE NOT isnan(unit_price)),
medians AS (
  SELECT product_id, median(unit_price) AS median_price FROM priced GROUP BY product_id
  HAVING COUNT(*) >= 5 AND median(unit_price) > 0
)
SELECT p.order_id, p.product_id, p.unit_price, m.median_price, p.unit_price / m.median_price AS ratio
FROM priced p JOIN medians m USING (product_id)
WHERE p.unit_price > 5 * m.median_price OR p.unit_price < m.median_price / 5
