-- Raw region spellings with their trimmed, upper-cased form and the number of spellings sharing it.
WITH counts AS (
  SELECT region AS raw_region, COUNT(*) AS rows FROM order_feed WHERE region IS NOT NULL GROUP BY region
), canon AS (
  SELECT *, upper(trim(raw_region, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))) AS canonical
  FROM counts
)
SELECT raw_region, canonical, upper(raw_region) AS gold_region, CAST(rows AS BIGINT) AS rows,
       CAST(COUNT(*) OVER (PARTITION BY canonical) AS BIGINT) AS variants
FROM canon
