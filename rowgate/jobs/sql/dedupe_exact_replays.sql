-- One row per distinct landed line with its number of identical copies.
SELECT *, CAST(COUNT(*) AS BIGINT) AS copies FROM order_feed GROUP BY ALL
