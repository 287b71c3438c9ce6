-- One advertiser's rows of all models over the 8 dates ending on the table's newest date.
SELECT date, product_id, ranking FROM recommendations
WHERE advertiser_id = '${advertiser_id}'
  AND date BETWEEN (SELECT max(date) FROM recommendations) - ${lookback_days}
               AND (SELECT max(date) FROM recommendations)
