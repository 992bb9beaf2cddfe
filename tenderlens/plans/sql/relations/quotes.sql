-- The named financial rows, tidied.
-- uses: name_texts, extract_prices
SELECT DISTINCT bid_id, row_idx, squashed AS vendor_name, price_extracted AS vendor_price,
       trim(regexp_replace(vendor_rank, '[\t-\r\x1c-\x1f\x{85}\pZ]+', ' ', 'g')) AS vendor_rank,
       min(row_idx) OVER same_name AS first_idx, max(row_idx) OVER same_name AS last_idx
FROM financial_rows
JOIN extract_prices USING (bid_id, row_idx)
JOIN name_texts ON text = financial_rows.vendor_name
WHERE squashed <> ''
WINDOW same_name AS (PARTITION BY bid_id, lower(squashed))
