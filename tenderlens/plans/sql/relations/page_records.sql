-- Each page's evaluations with its buyer and its winner.
-- uses: evaluate_result_pages, extract_buyer_details
SELECT *,
       arg_min_null(vendor_name, row_idx) FILTER (vendor_rank = 'L1') OVER page AS winner_name,
       arg_min_null(vendor_price, row_idx) FILTER (vendor_rank = 'L1') OVER page AS winner_price
FROM evaluate_result_pages JOIN extract_buyer_details USING (fetch_id)
WINDOW page AS (PARTITION BY fetch_id)
