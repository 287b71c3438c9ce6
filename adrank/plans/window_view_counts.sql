-- Views of every active product over the 31 dates ending on ${as_of}.
SELECT advertiser_id, product_id, count(*) AS product_views
FROM product_views
WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
  AND product_id IS NOT NULL
  AND date BETWEEN DATE '${as_of}' - ${lookback_days} AND DATE '${as_of}'
GROUP BY 1, 2
