-- Views, ad events and date span of advertiser ids not on the active list.
WITH e AS (
  SELECT advertiser_id, date, 1 AS v, 0 AS a FROM product_views
  UNION ALL
  SELECT advertiser_id, date, 0, 1 FROM ads_views
)
SELECT advertiser_id, CAST(sum(v) AS BIGINT) AS views, CAST(sum(a) AS BIGINT) AS ad_events,
       min(date) AS first_date, max(date) AS last_date
FROM e
WHERE advertiser_id IS NOT NULL
  AND advertiser_id NOT IN (SELECT advertiser_id FROM advertiser_ids)
GROUP BY 1
