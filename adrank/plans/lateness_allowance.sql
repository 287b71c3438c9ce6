-- Views kept and lost if each day closed 0 to ${longest} days after its date.
WITH late AS (
  SELECT advertiser_id, date, CAST(arrived_at AS DATE) - date AS days
  FROM view_arrivals
  WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
    AND product_id IS NOT NULL AND CAST(arrived_at AS DATE) >= date
)
SELECT CAST(a AS INTEGER) AS allowance,
       count(*) FILTER (WHERE days <= a) AS views_kept,
       count(*) FILTER (WHERE days > a) AS views_lost,
       CAST(count(*) FILTER (WHERE days > a) AS DOUBLE) / nullif(count(days), 0) AS lost_share,
       count(DISTINCT (advertiser_id, date)) FILTER (WHERE days > a) AS days_incomplete
FROM range(0, ${longest} + 1) t(a) LEFT JOIN late ON true
GROUP BY a
