-- uses: clean_offers
SELECT * EXCLUDE (record_id) FROM clean_offers
