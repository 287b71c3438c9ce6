-- Snapshot groups breaking a rule, with the first rule broken.
WITH g AS (
  SELECT date, advertiser_id, model, count(*) AS row_count,
         count(DISTINCT ranking) AS ranks, min(ranking) AS lo, max(ranking) AS hi,
         count(*) FILTER (WHERE ranking IS NULL) AS null_ranks,
         count(*) > (SELECT count(*) FROM (SELECT DISTINCT r2.product_id, r2.ranking
                     FROM recommendations r2
                     WHERE r2.date IS NOT DISTINCT FROM r.date
                       AND r2.advertiser_id IS NOT DISTINCT FROM r.advertiser_id
                       AND r2.model IS NOT DISTINCT FROM r.model)) AS repeated
  FROM recommendations r
  GROUP BY date, advertiser_id, model
), p AS (
  SELECT date, advertiser_id, model, row_count,
    CASE WHEN date IS NULL THEN 'null_date'
         WHEN model IS NULL OR model NOT IN ('top_products', 'top_ctr') THEN 'unknown_model'
         WHEN repeated THEN 'repeated_row'
         WHEN null_ranks > 0 OR lo <> 1 OR hi <> row_count OR ranks <> row_count THEN 'rank_gap'
         WHEN row_count > ${k} THEN 'too_many'
    END AS problem
  FROM g
)
SELECT * FROM p WHERE problem IS NOT NULL
