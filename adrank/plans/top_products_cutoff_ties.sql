-- Active advertisers with more than ${k} viewed products: the count at rank ${k} and whether rank ${k}+1 ties it.
WITH counts AS (
  SELECT advertiser_id, product_id, count(*) AS n
  FROM product_views
  WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
    AND product_id IS NOT NULL
    AND date BETWEEN DATE '${as_of}' - ${lookback_days} AND DATE '${as_of}'
  GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY advertiser_id ORDER BY n DESC, product_id) AS r,
         count(*) OVER (PARTITION BY advertiser_id) AS products
  FROM counts
)
SELECT advertiser_id, max(products) AS products,
       max(n) FILTER (WHERE r = ${k}) AS views_at_cutoff,
       max(n) FILTER (WHERE r = ${k} + 1) = max(n) FILTER (WHERE r = ${k}) AS tied_across_cutoff
FROM ranked WHERE products > ${k}
GROUP BY advertiser_id
