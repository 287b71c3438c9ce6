-- Places in the view rankings of ${start} to ${end} that changed with views that arrived later.
WITH runs AS (
  SELECT CAST(d AS DATE) AS run_date
  FROM generate_series(DATE '${start}', DATE '${end}', INTERVAL 1 DAY) t(d)
), counts AS (
  SELECT run_date, advertiser_id, product_id, count(*) AS new,
         count(*) FILTER (WHERE CAST(arrived_at AS DATE) <= run_date) AS old
  FROM runs JOIN view_arrivals ON date BETWEEN run_date - ${lookback_days} AND run_date
  WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids) AND product_id IS NOT NULL
  GROUP BY ALL
), places AS (
  SELECT run_date, advertiser_id, product_id, old,
         row_number() OVER (PARTITION BY run_date, advertiser_id ORDER BY old DESC, product_id) AS o,
         row_number() OVER (PARTITION BY run_date, advertiser_id ORDER BY new DESC, product_id) AS n
  FROM counts
), kept AS (
  SELECT run_date AS date, advertiser_id, product_id,
         CAST(CASE WHEN old > 0 AND o <= ${k} THEN o END AS INTEGER) AS old_ranking,
         CAST(CASE WHEN n <= ${k} THEN n END AS INTEGER) AS new_ranking
  FROM places
)
SELECT * FROM kept WHERE old_ranking IS DISTINCT FROM new_ranking
