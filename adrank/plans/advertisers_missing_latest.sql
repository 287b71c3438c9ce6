-- Listed advertisers without rows on the newest date, with their newest published date.
SELECT l.advertiser_id,
       (SELECT max(r.date) FROM recommendations r WHERE r.advertiser_id = l.advertiser_id) AS last_date
FROM (SELECT DISTINCT advertiser_id FROM advertiser_ids) l
WHERE l.advertiser_id NOT IN (
  SELECT advertiser_id FROM recommendations
  WHERE date = (SELECT max(date) FROM recommendations) AND advertiser_id IS NOT NULL)
