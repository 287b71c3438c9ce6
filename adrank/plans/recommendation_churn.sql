-- Products entering, leaving and staying between consecutive snapshots of each advertiser and model.
WITH r AS (
  SELECT * FROM recommendations WHERE date IS NOT NULL AND model IN ('top_products', 'top_ctr')
), d AS (
  SELECT advertiser_id, model, date,
         lag(date) OVER (PARTITION BY advertiser_id, model ORDER BY date) AS previous_date
  FROM (SELECT DISTINCT advertiser_id, model, date FROM r)
), s AS (
  SELECT DISTINCT advertiser_id, model, date, product_id FROM r WHERE product_id IS NOT NULL
), cur AS (
  SELECT d.advertiser_id, d.model, d.date, s.product_id FROM d JOIN s
    ON s.advertiser_id IS NOT DISTINCT FROM d.advertiser_id AND s.model = d.model AND s.date = d.date
  WHERE d.previous_date IS NOT NULL
), prev AS (
  SELECT d.advertiser_id, d.model, d.date, s.product_id FROM d JOIN s
    ON s.advertiser_id IS NOT DISTINCT FROM d.advertiser_id AND s.model = d.model
   AND s.date = d.previous_date
), j AS (
  SELECT coalesce(c.advertiser_id, p.advertiser_id) AS advertiser_id,
         coalesce(c.model, p.model) AS model, coalesce(c.date, p.date) AS date,
         c.product_id IS NOT NULL AS in_c, p.product_id IS NOT NULL AS in_p
  FROM cur c FULL JOIN prev p
    ON c.advertiser_id IS NOT DISTINCT FROM p.advertiser_id AND c.model = p.model
   AND c.date = p.date AND c.product_id = p.product_id
), g AS (
  SELECT advertiser_id, model, date,
         count(*) FILTER (WHERE in_c AND NOT in_p) AS entered,
         count(*) FILTER (WHERE in_p AND NOT in_c) AS exited,
         count(*) FILTER (WHERE in_c AND in_p) AS kept
  FROM j GROUP BY ALL
)
SELECT d.advertiser_id, d.model, d.date, d.previous_date,
       coalesce(g.entered, 0) AS entered, coalesce(g.exited, 0) AS exited,
       coalesce(g.kept, 0) AS kept
FROM d LEFT JOIN g
  ON g.advertiser_id IS NOT DISTINCT FROM d.advertiser_id AND g.model = d.model AND g.date = d.date
WHERE d.previous_date IS NOT NULL
