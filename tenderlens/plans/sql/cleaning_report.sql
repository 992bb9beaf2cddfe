-- uses: clean_offers
SELECT unnest(['quarantined', 'duplicate_vendor', 'anomaly',
               'missing_bid_value', 'missing_winner_price', 'missing_vendor_price']) AS check_name,
       unnest([count(*) - count(c.record_id),
               count(*) FILTER (duplicate_vendor_flag),
               count(*) FILTER (anomaly_flag),
               count(c.record_id) - count(c.bid_value),
               count(c.record_id) - count(c.winner_price),
               count(c.record_id) - count(c.vendor_price)]) AS affected,
       unnest([NULL, NULL, NULL,
               count(c.record_id) FILTER (r.bid_value <> '') - count(c.bid_value),
               count(c.record_id) FILTER (r.winner_price <> '') - count(c.winner_price),
               count(c.record_id) FILTER (r.vendor_price <> '') - count(c.vendor_price)
       ]) AS malformed,
       unnest([count(*)] || repeat([count(c.record_id)], 5)) AS total
FROM offer_records r LEFT JOIN clean_offers c ON c.record_id = r.record_id
