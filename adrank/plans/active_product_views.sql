-- Product views of listed advertisers, every other value unchanged.
SELECT * FROM product_views WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
