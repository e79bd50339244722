-- Every raw status spelling, its upper-cased form and whether the gate accepts it.
SELECT status AS raw_status, upper(status) AS normalized,
       status IS NULL OR upper(status) IN ('CREATED', 'PAID', 'SHIPPED', 'CANCELLED', 'RETURNED') AS accepted,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM order_feed GROUP BY status
