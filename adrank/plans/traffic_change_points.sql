-- For each advertiser, the date on which its share of views before that date is furthest from everyone's.
WITH v AS (
  SELECT * FROM product_views SEMI JOIN advertiser_ids USING (advertiser_id)
  WHERE product_id IS NOT NULL AND date IS NOT NULL
), d AS (
  SELECT date, sum(count(*)) OVER (ORDER BY date) - count(*) AS n_before FROM v GROUP BY date
), a AS (SELECT advertiser_id, count(*) AS views FROM v GROUP BY advertiser_id), s AS (
  SELECT a.advertiser_id, a.views, d.date, (SELECT count(*) FROM v) AS total,
         (count(v.date)::HUGEINT * (SELECT count(*) FROM v) - d.n_before * a.views)::HUGEINT AS size
  FROM a CROSS JOIN d LEFT JOIN v ON v.advertiser_id = a.advertiser_id AND v.date < d.date
  GROUP BY a.advertiser_id, a.views, d.date, d.n_before
)
SELECT advertiser_id, views, date AS change_date, size / (views * total)::DOUBLE AS shift,
       shift * shift * views > 4 AS changed
FROM s QUALIFY row_number() OVER (PARTITION BY advertiser_id ORDER BY abs(size) DESC, date) = 1
