-- Regions by net revenue, highest first, over the stored region revenue table.
SELECT
  region,
  order_count,
  units_sold,
  gross_revenue
FROM gold_revenue_by_region
ORDER BY gross_revenue DESC
