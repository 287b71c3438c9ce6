-- The snapshot of ${as_of}: each active advertiser's top ${k} products by views and by click-through rate.
WITH ev AS (
  SELECT * FROM product_views
  WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids) AND product_id IS NOT NULL
    AND date BETWEEN DATE '${as_of}' - ${lookback_days} AND DATE '${as_of}'
), ad AS (
  SELECT * FROM ads_views
  WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids) AND product_id IS NOT NULL
    AND date BETWEEN DATE '${as_of}' - ${lookback_days} AND DATE '${as_of}'
), v AS (
  SELECT advertiser_id, product_id, row_number() OVER (PARTITION BY advertiser_id
         ORDER BY count(*) DESC, product_id) AS ranking
  FROM ev GROUP BY 1, 2
), c AS (
  SELECT advertiser_id, product_id, row_number() OVER (PARTITION BY advertiser_id
         ORDER BY CAST(count(*) FILTER (WHERE type = 'click') AS DOUBLE)
                  / count(*) FILTER (WHERE type = 'impression') DESC, product_id) AS ranking
  FROM ad GROUP BY 1, 2 HAVING count(*) FILTER (WHERE type = 'impression') >= 1
)
SELECT DATE '${as_of}' AS date, advertiser_id, product_id, CAST(ranking AS INTEGER) AS ranking,
       'top_products' AS model FROM v WHERE ranking <= ${k}
UNION ALL
SELECT DATE '${as_of}', advertiser_id, product_id, CAST(ranking AS INTEGER), 'top_ctr'
FROM c WHERE ranking <= ${k}
