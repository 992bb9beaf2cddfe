-- uses: clean_offers
SELECT bid_id, nullif(COLUMNS('^(item_category|buyer_name|quantity)$'), '') AS "\1",
       bid_value, award_date,
       nullif(COLUMNS('^(result_page_url|address|ministry|department)$'), '') AS "\1",
       nullif(COLUMNS('^(organisation|office|state|vendor_name|vendor_rank)$'), '') AS "\1",
       vendor_price, nullif(COLUMNS('^(status_flag|remarks)$'), '') AS "\1",
       num_bidders, winner_name, winner_price, normalized_vendor_name, duplicate_vendor_flag,
       anomaly_flag, nullif(anomaly_reason, '') AS anomaly_reason
FROM clean_offers
