-- uses: offers, clean_statuses, flag_anomalies
SELECT record_id, bid_id, item_category, buyer_name, quantity, bid_value, award_date,
       result_page_url, address, ministry, department, organisation, office, state, vendor_name,
       coalesce(vendor_rank, 'Unknown') AS vendor_rank, vendor_price, clean_status AS status_flag,
       coalesce(remarks, '') AS remarks, num_bidders, winner_name, winner_price,
       vendor_name AS normalized_vendor_name,
       count(*) OVER (PARTITION BY bid_id, vendor_name) > 1 AS duplicate_vendor_flag,
       flagged.anomaly_reason IS NOT NULL AS anomaly_flag,
       coalesce(flagged.anomaly_reason, '') AS anomaly_reason
FROM offers
LEFT JOIN clean_statuses ON raw_status = offers.status_flag
LEFT JOIN flag_anomalies flagged USING (record_id, bid_id)
