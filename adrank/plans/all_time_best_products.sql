-- Both all-time winners of each active advertiser, labelled top_product and top_CTR.
WITH v AS (
  SELECT advertiser_id, product_id, count(date) AS n
  FROM product_views
  WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids) AND product_id IS NOT NULL
  GROUP BY 1, 2
), a AS (
  SELECT advertiser_id, product_id,
         count(*) FILTER (WHERE type = 'impression') AS impressions,
         count(*) FILTER (WHERE type = 'click') AS clicks
  FROM ads_views
  WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids) AND product_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT advertiser_id, product_id, 'top_product' AS model FROM (
  SELECT *, row_number() OVER (PARTITION BY advertiser_id ORDER BY n DESC, product_id) AS r FROM v
) WHERE r = 1
UNION ALL
SELECT advertiser_id, product_id, 'top_CTR' AS model FROM (
  SELECT *, row_number() OVER (PARTITION BY advertiser_id
         ORDER BY CAST(clicks AS DOUBLE) / impressions DESC, product_id) AS r
  FROM a WHERE impressions >= 1
) WHERE r = 1
