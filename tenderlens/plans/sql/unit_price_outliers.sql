-- uses: bids
SELECT bid_id, item_category, paid / units AS unit_price, count(*) OVER category AS category_bids,
       median(paid / units) OVER category AS median_unit_price,
       category_bids >= 5 AND (unit_price > 3 * median_unit_price
                               OR median_unit_price > 3 * unit_price) AS is_outlier
FROM bids
WHERE item_category <> '' AND unit_price IS NOT NULL
WINDOW category AS (PARTITION BY item_category)
