-- Each active advertiser's product of highest click-through rate over all dates.
WITH counts AS (
  SELECT advertiser_id, product_id,
         count(*) FILTER (WHERE type = 'impression') AS impressions,
         count(*) FILTER (WHERE type = 'click') AS clicks
  FROM ads_views
  WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids) AND product_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT advertiser_id, product_id, ctr FROM (
  SELECT *, CAST(clicks AS DOUBLE) / impressions AS ctr,
         row_number() OVER (PARTITION BY advertiser_id
         ORDER BY CAST(clicks AS DOUBLE) / impressions DESC, product_id) AS r
  FROM counts WHERE impressions >= 1
) WHERE r = 1
