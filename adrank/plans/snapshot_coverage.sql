-- Per published date: listed advertisers, those with each model's rows, and those with neither.
WITH l AS (SELECT DISTINCT advertiser_id FROM advertiser_ids),
     d AS (SELECT DISTINCT date FROM recommendations WHERE date IS NOT NULL),
     s AS (SELECT date, advertiser_id,
                  bool_or(model = 'top_products') AS v, bool_or(model = 'top_ctr') AS c
           FROM recommendations
           WHERE date IS NOT NULL AND model IN ('top_products', 'top_ctr')
             AND advertiser_id IN (SELECT advertiser_id FROM l)
           GROUP BY 1, 2)
SELECT d.date, (SELECT count(*) FROM l) AS listed,
       count(s.advertiser_id) FILTER (WHERE s.v) AS with_top_products,
       count(s.advertiser_id) FILTER (WHERE s.c) AS with_top_ctr,
       (SELECT count(*) FROM l) - count(s.advertiser_id) AS missing
FROM d LEFT JOIN s ON d.date = s.date
GROUP BY d.date
