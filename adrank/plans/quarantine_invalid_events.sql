-- Event rows breaking a rule, each with the first rule broken.
WITH l AS (SELECT DISTINCT advertiser_id FROM advertiser_ids),
c AS (
  SELECT 'product_views' AS source, advertiser_id, product_id, CAST(NULL AS VARCHAR) AS type, date,
    CASE WHEN advertiser_id IS NULL OR product_id IS NULL THEN 'null_key'
         WHEN date IS NULL THEN 'null_date'
         WHEN date > DATE '${as_of}' THEN 'future_date'
         WHEN advertiser_id NOT IN (SELECT advertiser_id FROM l) THEN 'inactive_advertiser'
    END AS reason
  FROM product_views
  UNION ALL
  SELECT 'ads_views', advertiser_id, product_id, type, date,
    CASE WHEN advertiser_id IS NULL OR product_id IS NULL THEN 'null_key'
         WHEN date IS NULL THEN 'null_date'
         WHEN date > DATE '${as_of}' THEN 'future_date'
         WHEN type IS NULL OR type NOT IN ('impression', 'click') THEN 'unknown_type'
         WHEN advertiser_id NOT IN (SELECT advertiser_id FROM l) THEN 'inactive_advertiser'
    END
  FROM ads_views
)
SELECT * FROM c WHERE reason IS NOT NULL
