-- uses: price_texts
WITH bare AS (
    SELECT DISTINCT bid_id, row_idx, price_text, trim(regexp_replace(
        list_reduce([price_text, '₹', ',', 'INR', 'Rs', 'Rs.', 'Cr.'],
                    lambda rest, mark: replace(rest, mark, '')),
        '[\t-\r\x1c-\x1f\x{85}\pZ]', ' ', 'g')) AS digits
    FROM financial_rows
)
SELECT bid_id, row_idx, nullif(try_cast(digits AS DOUBLE), 'NaN') AS price_extracted,
       price AS price_cleaned, price_extracted IS DISTINCT FROM price AS differs
FROM bare LEFT JOIN price_texts ON text = price_text
