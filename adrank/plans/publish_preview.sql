-- Per staged date: stored rows removed, batch rows added and null-date rows refused.
SELECT s.date,
       CASE WHEN s.date IS NULL THEN 0
            ELSE (SELECT count(*) FROM recommendations r WHERE r.date = s.date) END AS removed,
       CASE WHEN s.date IS NULL THEN 0 ELSE count(*) END AS added,
       CASE WHEN s.date IS NULL THEN count(*) ELSE 0 END AS refused
FROM staged_recommendations s GROUP BY s.date
