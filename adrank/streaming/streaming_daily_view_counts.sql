-- Views per active advertiser, product and date, every date kept.
SELECT advertiser_id, product_id, date, count(*) AS views FROM product_views
WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
  AND product_id IS NOT NULL AND date IS NOT NULL
GROUP BY 1, 2, 3
