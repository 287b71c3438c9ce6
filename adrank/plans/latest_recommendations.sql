-- One advertiser's (product_id, ranking) for one model on the table's newest date.
SELECT product_id, ranking FROM recommendations
WHERE date = (SELECT max(date) FROM recommendations)
  AND advertiser_id = '${advertiser_id}' AND model = '${model}'
