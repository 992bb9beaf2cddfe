-- uses: bids
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY organisation, office ORDER BY award_date, bid_id)
            - row_number() OVER (PARTITION BY organisation, office, winner_name
                                 ORDER BY award_date, bid_id) AS streak
    FROM bids
    WHERE has_buyer AND award_date IS NOT NULL AND winner_name IS NOT NULL
)
SELECT first(bid_id ORDER BY award_date, bid_id) AS first_bid_id, organisation, office, winner_name,
       count(*) AS wins, min(award_date) AS started_at, max(award_date) AS ended_at
FROM numbered
GROUP BY organisation, office, winner_name, streak
HAVING wins >= 3
