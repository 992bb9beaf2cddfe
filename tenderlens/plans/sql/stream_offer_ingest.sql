-- uses: listing_outcomes, clean_page_records, date_texts, price_texts
SELECT bid_id, row_idx, moment AS award_date, vendor_name, vendor_rank, vendor_price, status_flag,
       winner_name, winner_price, duplicate_vendor_flag,
       concat_ws('; ', CASE WHEN estimate.price <= 0 THEN 'Negative/Zero bid_value' END,
                 nullif(page.anomaly_reason, '')) AS anomaly_reason
FROM listing_outcomes l
JOIN clean_page_records page USING (fetch_id)
LEFT JOIN date_texts dated ON dated.text = l.award_date
LEFT JOIN price_texts estimate ON estimate.text = l.bid_value
WHERE outcome = 'extracted'
