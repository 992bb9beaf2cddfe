-- uses: clean_offers, bids, price_gaps, top_repeat_winners, top_competitive_categories
SELECT metric, 0 AS place, '' AS subject, coalesce(figure, 0)::DOUBLE AS metric_value
FROM (
    SELECT 'total_bids' AS metric, count(*) AS figure FROM bids
    UNION ALL SELECT 'total_vendors', count(*) FROM clean_offers
    UNION ALL SELECT 'avg_bidders_per_bid', avg(offers) FROM bids
    UNION ALL SELECT 'bids_above_3_bidders_pct', avg(if(offers > 3, 100, 0)) FROM bids
    UNION ALL SELECT 'avg_l1_l2_gap', avg(gap) FROM price_gaps
    UNION ALL SELECT 'duplicate_vendors', count(*) FROM clean_offers WHERE duplicate_vendor_flag
    UNION ALL SELECT 'anomalies_detected', count(*) FROM clean_offers WHERE anomaly_flag
    UNION ALL SELECT 'malformed_prices', count(*) FROM clean_offers WHERE vendor_price IS NULL
)
UNION ALL
SELECT 'top_repeat_winners', place, winner_name, wins FROM top_repeat_winners
UNION ALL
SELECT 'most_competitive_categories', place, item_category, avg_bidders
FROM top_competitive_categories
