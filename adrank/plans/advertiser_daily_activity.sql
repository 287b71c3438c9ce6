-- Each active advertiser's views, impressions, clicks and click-through rate per date.
WITH e AS (
  SELECT advertiser_id, date, 1 AS v, 0 AS i, 0 AS c FROM product_views
  WHERE product_id IS NOT NULL
  UNION ALL
  SELECT advertiser_id, date, 0, CASE WHEN type = 'impression' THEN 1 ELSE 0 END,
         CASE WHEN type = 'click' THEN 1 ELSE 0 END
  FROM ads_views WHERE product_id IS NOT NULL AND type IN ('impression', 'click')
), s AS (
  SELECT advertiser_id, date, CAST(sum(v) AS BIGINT) AS views,
         CAST(sum(i) AS BIGINT) AS impressions, CAST(sum(c) AS BIGINT) AS clicks
  FROM e
  WHERE date IS NOT NULL AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
  GROUP BY 1, 2
)
SELECT *, CASE WHEN impressions = 0 THEN NULL ELSE CAST(clicks AS DOUBLE) / impressions END AS ctr
FROM s
