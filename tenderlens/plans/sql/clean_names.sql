-- uses: name_texts
SELECT text AS raw_name, name AS clean_name,
       count(*) FILTER (is_vendor) AS as_vendor, count(*) FILTER (NOT is_vendor) AS as_winner
FROM (
    SELECT vendor_name AS text, true AS is_vendor FROM offer_records
    UNION ALL SELECT winner_name, false FROM offer_records
)
JOIN name_texts USING (text)
GROUP BY ALL
