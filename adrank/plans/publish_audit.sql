-- What publishing the staged batch twice removes, adds and refuses.
WITH batch AS (
  SELECT array_agg(DISTINCT date ORDER BY date) FILTER (WHERE date IS NOT NULL) AS dates,
         count(date) AS added, count(*) - count(date) AS refused
  FROM staged_recommendations
), stored AS (
  SELECT count(*) AS removed FROM recommendations
  WHERE date IN (SELECT date FROM staged_recommendations WHERE date IS NOT NULL)
)
SELECT 1 AS run, dates AS dates_replaced, removed AS rows_removed, added AS rows_added,
       refused AS rows_refused
FROM batch, stored
UNION ALL
SELECT 2, dates, added, added, refused FROM batch
