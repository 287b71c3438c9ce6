-- Impressions and clicks of every active product over the 31 dates ending on ${as_of}.
SELECT * FROM (
  SELECT advertiser_id, product_id,
         count(*) FILTER (WHERE type = 'impression') AS impressions,
         count(*) FILTER (WHERE type = 'click') AS clicks
  FROM ads_views
  WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
    AND product_id IS NOT NULL
    AND date BETWEEN DATE '${as_of}' - ${lookback_days} AND DATE '${as_of}'
  GROUP BY 1, 2
) WHERE impressions + clicks >= 1
