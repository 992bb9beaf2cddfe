-- The saved records that belong to a bid, with clean names, prices and dates.
-- uses: clean_prices, name_texts, date_texts
SELECT r.* REPLACE (
           vendor.name AS vendor_name, winner.name AS winner_name, dated.moment AS award_date,
           p.bid_value AS bid_value, p.vendor_price AS vendor_price,
           p.winner_price AS winner_price),
       r.vendor_name AS spelling,
       coalesce(regexp_full_match(
           lower(regexp_replace(status_flag, '[\t-\r\x1c-\x1f\x{85}\pZ]', ' ', 'g')),
           ' *(disqualified|non-compliant) *'), false) AS rejected
FROM offer_records r
JOIN clean_prices p ON p.record_id = r.record_id
LEFT JOIN name_texts vendor ON vendor.text = r.vendor_name
LEFT JOIN name_texts winner ON winner.text = r.winner_name
LEFT JOIN date_texts dated ON dated.text = r.award_date
WHERE r.bid_id <> ''
