-- Every row of the table's newest date.
SELECT * FROM recommendations WHERE date = (SELECT max(date) FROM recommendations)
