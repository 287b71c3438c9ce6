-- Each active advertiser's 20 most viewed products over the 31 dates ending on ${as_of}.
WITH active AS (SELECT DISTINCT advertiser_id FROM advertiser_ids),
counts AS (
  SELECT v.advertiser_id, v.product_id, count(*) AS product_views
  FROM product_views v
  WHERE v.advertiser_id IN (SELECT advertiser_id FROM active)
    AND v.product_id IS NOT NULL
    AND v.date BETWEEN DATE '${as_of}' - ${lookback_days} AND DATE '${as_of}'
  GROUP BY 1, 2
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY advertiser_id
         ORDER BY product_views DESC, product_id ASC) AS INTEGER) AS ranking
  FROM counts
)
SELECT advertiser_id, product_id, product_views, ranking, DATE '${as_of}' AS date
FROM ranked WHERE ranking <= ${k}
