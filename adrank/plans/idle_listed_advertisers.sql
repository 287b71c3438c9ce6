-- Listed advertisers with no usable event in the 31 dates ending on ${as_of}, with their newest event date.
WITH e AS (
  SELECT advertiser_id, date FROM product_views WHERE product_id IS NOT NULL
  UNION ALL
  SELECT advertiser_id, date FROM ads_views
  WHERE product_id IS NOT NULL AND type IN ('impression', 'click')
), n AS (
  SELECT advertiser_id, max(date) AS last_event_date FROM e
  WHERE advertiser_id IS NOT NULL AND date <= DATE '${as_of}' GROUP BY 1
)
SELECT l.advertiser_id, n.last_event_date
FROM (SELECT DISTINCT advertiser_id FROM advertiser_ids) l
LEFT JOIN n ON n.advertiser_id = l.advertiser_id
WHERE n.last_event_date IS NULL OR n.last_event_date < DATE '${as_of}' - ${lookback_days}
