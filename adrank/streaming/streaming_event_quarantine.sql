-- Ad events breaking a rule, each with the first rule broken.
SELECT advertiser_id, product_id, type, date,
  CASE WHEN advertiser_id IS NULL OR product_id IS NULL THEN 'null_key'
       WHEN date IS NULL THEN 'null_date'
       WHEN date > DATE '${as_of}' THEN 'future_date'
       WHEN type IS NULL OR type NOT IN ('impression', 'click') THEN 'unknown_type'
       WHEN advertiser_id NOT IN (SELECT advertiser_id FROM advertiser_ids) THEN 'inactive_advertiser'
  END AS reason
FROM ads_views
WHERE reason IS NOT NULL
