-- Unbroken runs of days per recommended product.
WITH d AS (
  SELECT advertiser_id, model, product_id, date, min(ranking) AS ranking
  FROM recommendations WHERE date IS NOT NULL GROUP BY ALL
), p AS (
  SELECT *, date - row_number() OVER (PARTITION BY advertiser_id, model, product_id ORDER BY date)::INT AS period FROM d
)
SELECT advertiser_id, model, product_id, min(date) AS first_date, max(date) AS last_date,
       count(*) AS days, min(ranking) AS best_ranking
FROM p GROUP BY advertiser_id, model, product_id, period
