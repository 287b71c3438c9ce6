-- Rows per source table and validation outcome.
WITH l AS (SELECT DISTINCT advertiser_id FROM advertiser_ids),
c AS (
  SELECT 'product_views' AS source,
    CASE WHEN advertiser_id IS NULL OR product_id IS NULL THEN 'null_key'
         WHEN date IS NULL THEN 'null_date'
         WHEN date > DATE '${as_of}' THEN 'future_date'
         WHEN advertiser_id NOT IN (SELECT advertiser_id FROM l) THEN 'inactive_advertiser'
         ELSE 'valid'
    END AS reason
  FROM product_views
  UNION ALL
  SELECT 'ads_views',
    CASE WHEN advertiser_id IS NULL OR product_id IS NULL THEN 'null_key'
         WHEN date IS NULL THEN 'null_date'
         WHEN date > DATE '${as_of}' THEN 'future_date'
         WHEN type IS NULL OR type NOT IN ('impression', 'click') THEN 'unknown_type'
         WHEN advertiser_id NOT IN (SELECT advertiser_id FROM l) THEN 'inactive_advertiser'
         ELSE 'valid'
    END
  FROM ads_views
)
SELECT source, reason, count(*) AS row_count FROM c GROUP BY 1, 2
