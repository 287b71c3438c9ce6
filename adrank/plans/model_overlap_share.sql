-- Sizes of both models' distinct product sets per date and advertiser, their intersection and Jaccard index.
WITH v AS (SELECT DISTINCT date, advertiser_id, product_id FROM recommendations
           WHERE date IS NOT NULL AND model = 'top_products' AND product_id IS NOT NULL),
     c AS (SELECT DISTINCT date, advertiser_id, product_id FROM recommendations
           WHERE date IS NOT NULL AND model = 'top_ctr' AND product_id IS NOT NULL),
     u AS (SELECT date, advertiser_id, product_id,
                  bool_or(s = 'v') AS in_v, bool_or(s = 'c') AS in_c
           FROM (SELECT *, 'v' AS s FROM v UNION ALL SELECT *, 'c' AS s FROM c)
           GROUP BY ALL)
SELECT date, advertiser_id,
       count(*) FILTER (WHERE in_v) AS views_products,
       count(*) FILTER (WHERE in_c) AS ctr_products,
       count(*) FILTER (WHERE in_v AND in_c) AS shared,
       (count(*) FILTER (WHERE in_v AND in_c)) / count(*) AS jaccard
FROM u GROUP BY date, advertiser_id
