-- uses: bids, offers
SELECT bid_id, item_category, organisation, award_date AS award_time, offers, named_vendors,
       winner_name, winner_price, bid_value, lowest_price, highest_price,
       CASE WHEN bid_value > 0 AND isfinite(bid_value)
            THEN 100 * (bid_value - paid) / bid_value END AS saving_pct
FROM bids
JOIN (SELECT bid_id, min(vendor_price) AS lowest_price, max(vendor_price) AS highest_price
      FROM offers GROUP BY ALL) USING (bid_id)
