-- Every vendor or winner spelling of the tables, squashed and as a clean name.
SELECT text,
       trim(regexp_replace(text, '[\t-\r\x1c-\x1f\x{85}\pZ]+', ' ', 'g')) AS squashed,
       CASE WHEN upper(squashed) NOT IN ('', 'NAN', 'NONE') THEN upper(squashed) END AS name
FROM (
    SELECT unnest([vendor_name, winner_name]) AS text FROM offer_records
    UNION SELECT vendor_name FROM technical_rows
    UNION SELECT vendor_name FROM financial_rows
)
