-- Views, impressions and clicks of each recommended product in the ${follow_days} days after its date.
WITH r AS (
  SELECT DISTINCT date, advertiser_id, product_id, model FROM recommendations
  WHERE date IS NOT NULL AND model IN ('top_products', 'top_ctr')
)
SELECT r.date, r.advertiser_id, r.product_id, r.model,
  (SELECT count(*) FROM product_views v WHERE v.advertiser_id = r.advertiser_id
     AND v.product_id = r.product_id AND v.date > r.date AND v.date <= r.date + ${follow_days}) AS views,
  (SELECT count(*) FROM ads_views a WHERE a.advertiser_id = r.advertiser_id
     AND a.product_id = r.product_id AND a.date > r.date AND a.date <= r.date + ${follow_days}
     AND a.type = 'impression') AS impressions,
  (SELECT count(*) FROM ads_views a WHERE a.advertiser_id = r.advertiser_id
     AND a.product_id = r.product_id AND a.date > r.date AND a.date <= r.date + ${follow_days}
     AND a.type = 'click') AS clicks
FROM r
