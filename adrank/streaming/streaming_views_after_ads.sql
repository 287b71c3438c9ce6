-- Views in the days before and after each day with an ad, per product.
WITH v AS (
  SELECT advertiser_id, product_id, date, count(*) AS n FROM product_views SEMI JOIN advertiser_ids USING (advertiser_id)
  WHERE product_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
), a AS (
  SELECT advertiser_id, product_id, date, count(*) FILTER (type = 'impression') AS impressions,
         count(*) FILTER (type = 'click') AS clicks
  FROM ads_views SEMI JOIN advertiser_ids USING (advertiser_id)
  WHERE product_id IS NOT NULL AND date IS NOT NULL AND type IN ('impression', 'click') GROUP BY ALL
)
SELECT a.*, coalesce(sum(v.n) FILTER (v.date < a.date), 0)::BIGINT AS views_before,
       coalesce(sum(v.n) FILTER (v.date > a.date), 0)::BIGINT AS views_after
FROM a LEFT JOIN v ON v.advertiser_id = a.advertiser_id AND v.product_id = a.product_id
  AND v.date BETWEEN a.date - $days AND a.date + $days
GROUP BY ALL
