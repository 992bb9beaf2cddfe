-- Every price text of the tables, as the cleaning rule reads it.
WITH texts AS (
    SELECT unnest([bid_value, vendor_price, winner_price]) AS text FROM offer_records
    UNION SELECT price_text FROM financial_rows
    UNION SELECT bid_value FROM listings
), bare AS (
    SELECT text, regexp_replace(
        list_reduce([text, '₹', ',', 'Rs.', 'Rs', 'Cr.', 'Cr', 'INR'],
                    lambda rest, mark: replace(rest, mark, '')),
        '[\t-\r\x1c-\x1f\x{85}\pZ]', '', 'g') AS digits
    FROM texts
)
SELECT text, try_cast(ltrim(digits, '+') AS DOUBLE) AS price
FROM bare
WHERE regexp_full_match(digits, '(?i)[+-]?inf(inity)?')
   OR regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(price)
