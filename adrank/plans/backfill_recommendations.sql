-- The snapshot of every run date from ${start} to ${end}, each over its own 31-date window.
WITH runs AS (
  SELECT CAST(d AS DATE) AS run_date
  FROM generate_series(DATE '${start}', DATE '${end}', INTERVAL 1 DAY) t(d)
), ev AS (
  SELECT r.run_date, e.advertiser_id, e.product_id FROM runs r JOIN product_views e
    ON e.date BETWEEN r.run_date - ${lookback_days} AND r.run_date
  WHERE e.advertiser_id IN (SELECT advertiser_id FROM advertiser_ids) AND e.product_id IS NOT NULL
), ad AS (
  SELECT r.run_date, e.advertiser_id, e.product_id, e.type FROM runs r JOIN ads_views e
    ON e.date BETWEEN r.run_date - ${lookback_days} AND r.run_date
  WHERE e.advertiser_id IN (SELECT advertiser_id FROM advertiser_ids) AND e.product_id IS NOT NULL
), v AS (
  SELECT run_date, advertiser_id, product_id, row_number() OVER (
           PARTITION BY run_date, advertiser_id ORDER BY count(*) DESC, product_id) AS ranking
  FROM ev GROUP BY 1, 2, 3
), c AS (
  SELECT run_date, advertiser_id, product_id, row_number() OVER (
           PARTITION BY run_date, advertiser_id
           ORDER BY CAST(count(*) FILTER (WHERE type = 'click') AS DOUBLE)
                    / count(*) FILTER (WHERE type = 'impression') DESC, product_id) AS ranking
  FROM ad GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE type = 'impression') >= 1
)
SELECT run_date AS date, advertiser_id, product_id, CAST(ranking AS INTEGER) AS ranking,
       'top_products' AS model FROM v WHERE ranking <= ${k}
UNION ALL
SELECT run_date, advertiser_id, product_id, CAST(ranking AS INTEGER), 'top_ctr'
FROM c WHERE ranking <= ${k}
