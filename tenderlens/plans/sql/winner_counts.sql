-- uses: bids
SELECT winner_name, count(*) AS wins FROM bids WHERE winner_name IS NOT NULL GROUP BY ALL
