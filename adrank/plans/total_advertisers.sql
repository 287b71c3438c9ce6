-- Distinct non-null advertisers ever published.
SELECT count(DISTINCT advertiser_id) AS total_advertisers FROM recommendations
