-- uses: match_vendors
SELECT bid_id, item_category, coalesce(buyer.buyer_name, '') AS buyer_name, quantity, bid_value,
       award_date, result_page_url,
       coalesce(COLUMNS('^(address|ministry|department|organisation|office|state)$'), '') AS "\1",
       vendor_name, vendor_rank, vendor_price, status_flag, remarks, num_bidders,
       arg_min_null(vendor_name, row_idx) FILTER (vendor_rank = 'L1') OVER bid AS winner_name,
       arg_min_null(vendor_price, row_idx) FILTER (vendor_rank = 'L1') OVER bid AS winner_price,
       row_idx
FROM match_vendors
JOIN (SELECT DISTINCT ON (bid_id) * FROM listings ORDER BY listing_id) USING (bid_id)
LEFT JOIN (SELECT DISTINCT * FROM buyer_records) buyer USING (bid_id)
WHERE bid_id <> ''
WINDOW bid AS (PARTITION BY bid_id)
