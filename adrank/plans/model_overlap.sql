-- Pairs of top_products and top_ctr rows sharing date, advertiser and product, per recent date and advertiser.
WITH recent AS (
  SELECT * FROM recommendations
  WHERE date BETWEEN (SELECT max(date) FROM recommendations) - ${lookback_days}
                 AND (SELECT max(date) FROM recommendations)
), v AS (SELECT * FROM recent WHERE model = 'top_products'),
   c AS (SELECT * FROM recent WHERE model = 'top_ctr')
SELECT v.date, v.advertiser_id, count(*) AS qty_product_overlapping
FROM v JOIN c ON v.date = c.date AND v.advertiser_id = c.advertiser_id AND v.product_id = c.product_id
GROUP BY 1, 2
