-- The published table without unusable rows, each product once and rankings numbered from 1.
WITH once AS (
  SELECT date, advertiser_id, product_id, model, min(ranking) AS old
  FROM recommendations
  WHERE date IS NOT NULL AND advertiser_id IS NOT NULL AND product_id IS NOT NULL
    AND ranking IS NOT NULL AND model IN ('top_products', 'top_ctr')
  GROUP BY ALL
), numbered AS (
  SELECT *, row_number() OVER (
    PARTITION BY date, advertiser_id, model ORDER BY old, product_id) AS place
  FROM once
)
SELECT date, advertiser_id, product_id, CAST(place AS INTEGER) AS ranking, model
FROM numbered WHERE place <= ${k}
