-- Per listed advertiser, the products of its newest snapshot merged from both models.
WITH r AS (
  SELECT * FROM recommendations SEMI JOIN advertiser_ids USING (advertiser_id)
  WHERE model IN ('top_products', 'top_ctr') AND date IS NOT NULL AND product_id IS NOT NULL AND ranking IS NOT NULL
), n AS (SELECT *, max(date) OVER (PARTITION BY advertiser_id) AS newest FROM r), p AS (
  SELECT advertiser_id, date, product_id, list_sort(list(ranking)) AS places
  FROM (SELECT advertiser_id, date, product_id, model, min(ranking) AS ranking FROM n WHERE date = newest GROUP BY ALL)
  GROUP BY ALL
)
SELECT advertiser_id, product_id,
       row_number() OVER (PARTITION BY advertiser_id ORDER BY places[1], places[2] NULLS LAST, product_id)::INT AS ranking,
       date
FROM p QUALIFY ranking <= $k
