-- Impressions, clicks and other events per advertiser, product and date.
SELECT advertiser_id, product_id, date,
       count(*) FILTER (WHERE type = 'impression') AS impressions,
       count(*) FILTER (WHERE type = 'click') AS clicks,
       count(*) FILTER (WHERE type IS NULL OR type NOT IN ('impression', 'click')) AS other_events
FROM ads_views
WHERE advertiser_id IS NOT NULL AND product_id IS NOT NULL AND date IS NOT NULL
GROUP BY 1, 2, 3
