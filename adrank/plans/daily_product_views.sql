-- Views per advertiser, product and date over all rows with the three fields non-null.
SELECT advertiser_id, product_id, date, count(*) AS views FROM product_views
WHERE advertiser_id IS NOT NULL AND product_id IS NOT NULL AND date IS NOT NULL
GROUP BY 1, 2, 3
