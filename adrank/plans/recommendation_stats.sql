-- One row: distinct advertisers, sorted snapshot dates and the recent overlap as sorted structs.
WITH recent AS (
  SELECT * FROM recommendations
  WHERE date BETWEEN (SELECT max(date) FROM recommendations) - ${lookback_days}
                 AND (SELECT max(date) FROM recommendations)
), overlap AS (
  SELECT v.date, v.advertiser_id, count(*) AS qty_product_overlapping
  FROM (SELECT * FROM recent WHERE model = 'top_products') v
  JOIN (SELECT * FROM recent WHERE model = 'top_ctr') c
    ON v.date = c.date AND v.advertiser_id = c.advertiser_id AND v.product_id = c.product_id
  GROUP BY 1, 2
)
SELECT
  (SELECT count(DISTINCT advertiser_id) FROM recommendations) AS total_advertisers,
  (SELECT coalesce(list(d ORDER BY d), []) FROM (
      SELECT DISTINCT strftime(date, '%Y-%m-%d') AS d FROM recommendations WHERE date IS NOT NULL))
    AS available_dates,
  (SELECT coalesce(list({'date': strftime(date, '%Y-%m-%d'), 'advertiser_id': advertiser_id,
                         'qty_product_overlapping': qty_product_overlapping}
                        ORDER BY date, advertiser_id), [])
     FROM overlap) AS product_overlapping
