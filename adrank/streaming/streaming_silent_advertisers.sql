-- Views of listed advertisers after which none arrived for a week.
WITH v AS (
  SELECT advertiser_id, arrived_at, lead(arrived_at) OVER (PARTITION BY advertiser_id ORDER BY arrived_at) AS following
  FROM view_arrivals SEMI JOIN advertiser_ids USING (advertiser_id)
), s AS (
  SELECT advertiser_id, arrived_at AS last_view_at FROM v
  WHERE coalesce(following, (SELECT max(arrived_at) FROM view_arrivals)) > arrived_at + INTERVAL 168 HOUR
), p AS (
  SELECT *, lag(last_view_at) OVER (PARTITION BY advertiser_id ORDER BY last_view_at) AS previous FROM s
)
SELECT p.advertiser_id, p.last_view_at, count(*) AS views
FROM p JOIN v ON v.advertiser_id = p.advertiser_id AND v.arrived_at <= p.last_view_at
  AND (p.previous IS NULL OR v.arrived_at > p.previous)
GROUP BY p.advertiser_id, p.last_view_at
