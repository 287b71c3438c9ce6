-- Each active advertiser's 20 products of highest click-through rate over the 31 dates ending on ${as_of}.
WITH counts AS (
  SELECT advertiser_id, product_id,
         count(*) FILTER (WHERE type = 'impression') AS impressions,
         count(*) FILTER (WHERE type = 'click') AS clicks
  FROM ads_views
  WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
    AND product_id IS NOT NULL
    AND date BETWEEN DATE '${as_of}' - ${lookback_days} AND DATE '${as_of}'
  GROUP BY 1, 2
),
scored AS (
  SELECT *, CAST(clicks AS DOUBLE) / impressions AS ctr FROM counts WHERE impressions >= 1
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY advertiser_id
         ORDER BY ctr DESC, product_id ASC) AS INTEGER) AS ranking
  FROM scored
)
SELECT advertiser_id, product_id, impressions, clicks, ctr, ranking, DATE '${as_of}' AS date
FROM ranked WHERE ranking <= ${k}
