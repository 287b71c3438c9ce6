-- The published table after replacing every non-null date of the staged batch.
SELECT * FROM recommendations
WHERE date IS NULL
   OR date NOT IN (SELECT date FROM staged_recommendations WHERE date IS NOT NULL)
UNION ALL
SELECT * FROM staged_recommendations WHERE date IS NOT NULL
