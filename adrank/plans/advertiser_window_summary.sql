-- Each active advertiser's windowed views, distinct products viewed, ad traffic and click-through rate.
WITH v AS (
  SELECT * FROM product_views
  WHERE product_id IS NOT NULL AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
    AND date BETWEEN DATE '${as_of}' - ${lookback_days} AND DATE '${as_of}'
), a AS (
  SELECT * FROM ads_views
  WHERE product_id IS NOT NULL AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
    AND date BETWEEN DATE '${as_of}' - ${lookback_days} AND DATE '${as_of}'
    AND type IN ('impression', 'click')
), ids AS (SELECT advertiser_id FROM v UNION SELECT advertiser_id FROM a)
SELECT *, CASE WHEN impressions = 0 THEN NULL ELSE CAST(clicks AS DOUBLE) / impressions END AS ctr
FROM (SELECT ids.advertiser_id,
  (SELECT count(*) FROM v WHERE v.advertiser_id = ids.advertiser_id) AS views,
  (SELECT count(DISTINCT product_id) FROM v WHERE v.advertiser_id = ids.advertiser_id) AS products_viewed,
  (SELECT count(*) FROM a WHERE a.advertiser_id = ids.advertiser_id AND type = 'impression') AS impressions,
  (SELECT count(*) FROM a WHERE a.advertiser_id = ids.advertiser_id AND type = 'click') AS clicks
FROM ids)
