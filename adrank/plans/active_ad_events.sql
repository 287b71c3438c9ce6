-- Ad events of listed advertisers, every other value unchanged.
SELECT * FROM ads_views WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
