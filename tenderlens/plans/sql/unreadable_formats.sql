-- uses: price_texts, date_texts
SELECT field, regexp_replace(given, '\d+', '9', 'g') AS shape, count(*) AS records,
       min(given) AS example
FROM offer_records UNPIVOT (given FOR field IN (bid_value, winner_price, vendor_price, award_date))
LEFT JOIN price_texts ON price_texts.text = given
LEFT JOIN date_texts ON date_texts.text = given
WHERE given <> '' AND if(field = 'award_date', moment IS NULL, price IS NULL)
GROUP BY ALL
