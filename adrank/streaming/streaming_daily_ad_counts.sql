-- Impressions and clicks per active advertiser, product and date, every date kept.
SELECT * FROM (
  SELECT advertiser_id, product_id, date,
         count(*) FILTER (WHERE type = 'impression') AS impressions,
         count(*) FILTER (WHERE type = 'click') AS clicks
  FROM ads_views
  WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
    AND product_id IS NOT NULL AND date IS NOT NULL
  GROUP BY 1, 2, 3
) WHERE impressions + clicks >= 1
