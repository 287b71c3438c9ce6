-- Every active product tied at its advertiser's maximum all-time view count.
WITH counts AS (
  SELECT advertiser_id, product_id, count(date) AS product_views
  FROM product_views
  WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids) AND product_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT advertiser_id, product_id, product_views FROM (
  SELECT *, max(product_views) OVER (PARTITION BY advertiser_id) AS m FROM counts
) WHERE product_views = m
