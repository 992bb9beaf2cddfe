-- uses: harvest_listings, current_result_pages, clean_page_records
SELECT bid_id, item_category, page.buyer_name, quantity, NULL::DOUBLE AS bid_value,
       CASE WHEN regexp_full_match(card.award_date, '\d\d-\d\d-\d{4} \d\d?:\d\d [AP]M')
            THEN try_strptime(card.award_date, '%d-%m-%Y %I:%M %p') END AS award_date,
       result_page_url, address, ministry, department, organisation, office, state, vendor_name,
       vendor_rank, vendor_price, status_flag, remarks, num_bidders, winner_name, winner_price,
       vendor_name AS normalized_vendor_name, duplicate_vendor_flag,
       anomaly_reason <> '' AS anomaly_flag, anomaly_reason, row_idx
FROM harvest_listings card
JOIN current_result_pages stored ON stored.url = nullif(card.result_page_url, '')
JOIN clean_page_records page ON page.fetch_id = stored.fetch_id
QUALIFY rank() OVER (PARTITION BY bid_id ORDER BY crawl_id, page_num, snapshot_id, card_idx) = 1
