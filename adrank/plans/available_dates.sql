-- Rows stored per non-null snapshot date.
SELECT date, count(*) AS row_count FROM recommendations WHERE date IS NOT NULL GROUP BY 1
