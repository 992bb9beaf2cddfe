-- uses: bids
WITH purchases AS (
    SELECT bid_id, organisation, item_category, award_date AS award_time, paid / units AS unit_price
    FROM bids
    WHERE organisation <> '' AND item_category <> ''
      AND award_date IS NOT NULL AND unit_price IS NOT NULL
)
SELECT p.*, earlier.bid_id AS previous_bid_id, earlier.unit_price AS previous_unit_price,
       p.unit_price / earlier.unit_price AS price_ratio
FROM purchases p
LEFT JOIN purchases earlier
       ON earlier.organisation = p.organisation AND earlier.item_category = p.item_category
      AND earlier.award_time < p.award_time
QUALIFY row_number() OVER (PARTITION BY p.bid_id
                           ORDER BY earlier.award_time DESC, earlier.bid_id DESC) = 1
