-- Each active advertiser's products of highest click-through rate, shrunk towards the advertiser's own
-- rate by ${strength} impressions, over the dates ending on ${as_of}.
WITH counts AS (
  SELECT advertiser_id, product_id,
         count(*) FILTER (WHERE type = 'impression') AS impressions,
         count(*) FILTER (WHERE type = 'click') AS clicks
  FROM ads_views
  WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
    AND product_id IS NOT NULL
    AND date BETWEEN DATE '${as_of}' - ${lookback_days} AND DATE '${as_of}'
  GROUP BY 1, 2
  HAVING count(*) FILTER (WHERE type = 'impression') >= 1
),
own AS (
  SELECT advertiser_id, sum(clicks) AS all_clicks, sum(impressions) AS all_impressions FROM counts GROUP BY 1
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY advertiser_id
         ORDER BY CAST(clicks * all_impressions + ${strength} * all_clicks AS DOUBLE) / (impressions + ${strength}) DESC,
                  product_id ASC) AS INTEGER) AS ranking
  FROM counts JOIN own USING (advertiser_id)
)
SELECT advertiser_id, product_id, impressions, clicks,
       CAST(all_clicks AS DOUBLE) / CAST(all_impressions AS DOUBLE) AS advertiser_ctr,
       (clicks + ${strength} * (CAST(all_clicks AS DOUBLE) / CAST(all_impressions AS DOUBLE))) / (impressions + ${strength}) AS smoothed_ctr,
       ranking, DATE '${as_of}' AS date
FROM ranked WHERE ranking <= ${k}
