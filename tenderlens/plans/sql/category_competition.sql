-- uses: offers
SELECT item_category, count(DISTINCT bid_id) AS bids,
       count(*) / count(DISTINCT bid_id) AS avg_bidders
FROM offers
WHERE item_category IS NOT NULL
GROUP BY ALL
