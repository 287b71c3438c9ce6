-- Days recommended, best ranking and first and last date of each recommended product.
SELECT advertiser_id, model, product_id, count(DISTINCT date) AS days,
       min(ranking) AS best_ranking, min(date) AS first_date, max(date) AS last_date
FROM recommendations
WHERE date IS NOT NULL AND model IN ('top_products', 'top_ctr')
GROUP BY 1, 2, 3
