-- Every row of the 8 dates ending on the table's newest date.
SELECT * FROM recommendations
WHERE date BETWEEN (SELECT max(date) FROM recommendations) - ${lookback_days}
               AND (SELECT max(date) FROM recommendations)
