-- uses: listing_outcomes
SELECT listing_id, bid_id, outcome, if(outcome = 'extracted', vendors, 0) AS offers
FROM listing_outcomes
ORDER BY listing_id
LIMIT 30
