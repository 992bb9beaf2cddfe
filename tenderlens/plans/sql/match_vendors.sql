-- uses: matched_rows, quotes
SELECT bid_id, row_idx, vendor_name, vendor_rank, vendor_price, status_flag, remarks, num_bidders,
       match_kind
FROM matched_rows
UNION ALL
SELECT bid_id, row_idx, vendor_name, vendor_rank, vendor_price, NULL, NULL,
       count(*) OVER (PARTITION BY bid_id)::INTEGER, 'financial_only'
FROM quotes ANTI JOIN matched_rows USING (bid_id)
