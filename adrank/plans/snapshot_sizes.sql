-- Rows stored per non-null snapshot date, advertiser and model label.
SELECT date, advertiser_id, model, count(*) AS row_count FROM recommendations
WHERE date IS NOT NULL GROUP BY 1, 2, 3
