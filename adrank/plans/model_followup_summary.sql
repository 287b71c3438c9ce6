-- Follow-up views, impressions and clicks per model and ranking over distinct recommendations.
WITH r AS (
  SELECT date, advertiser_id, product_id, model, min(ranking) AS ranking FROM recommendations
  WHERE date IS NOT NULL AND model IN ('top_products', 'top_ctr')
  GROUP BY date, advertiser_id, product_id, model
), f AS (
  SELECT r.model, r.ranking,
    (SELECT count(*) FROM product_views v WHERE v.advertiser_id = r.advertiser_id
       AND v.product_id = r.product_id AND v.date > r.date AND v.date <= r.date + ${follow_days}) AS views,
    (SELECT count(*) FROM ads_views a WHERE a.advertiser_id = r.advertiser_id
       AND a.product_id = r.product_id AND a.date > r.date AND a.date <= r.date + ${follow_days}
       AND a.type = 'impression') AS impressions,
    (SELECT count(*) FROM ads_views a WHERE a.advertiser_id = r.advertiser_id
       AND a.product_id = r.product_id AND a.date > r.date AND a.date <= r.date + ${follow_days}
       AND a.type = 'click') AS clicks
  FROM r
)
SELECT model, ranking, count(*) AS recommendations, CAST(sum(views) AS BIGINT) AS views,
       CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
       CASE WHEN sum(impressions) = 0 THEN NULL
            ELSE CAST(sum(clicks) AS DOUBLE) / sum(impressions) END AS ctr
FROM f GROUP BY model, ranking
