-- uses: price_texts
SELECT record_id, estimate.price AS bid_value, quote.price AS vendor_price,
       award.price AS winner_price
FROM offer_records r
LEFT JOIN price_texts estimate ON estimate.text = r.bid_value
LEFT JOIN price_texts quote ON quote.text = r.vendor_price
LEFT JOIN price_texts award ON award.text = r.winner_price
