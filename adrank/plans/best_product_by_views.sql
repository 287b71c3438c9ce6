-- Each active advertiser's most viewed product over all dates; ties to the smaller product id.
WITH counts AS (
  SELECT advertiser_id, product_id, count(date) AS product_views
  FROM product_views
  WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids) AND product_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT advertiser_id, product_id, product_views FROM (
  SELECT *, row_number() OVER (PARTITION BY advertiser_id
         ORDER BY product_views DESC, product_id) AS r FROM counts
) WHERE r = 1
