-- uses: listing_outcomes, page_records
SELECT bid_id, item_category, page.buyer_name, quantity, bid_value, award_date, result_page_url,
       address, ministry, department, organisation, office, state, vendor_name, vendor_rank,
       vendor_price, status_flag, remarks, num_bidders, winner_name, winner_price, row_idx
FROM listing_outcomes JOIN page_records page USING (fetch_id)
WHERE outcome = 'extracted'
