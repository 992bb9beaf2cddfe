-- uses: bids
SELECT item_category, sum(wins)::BIGINT AS awards, count(*) AS winners,
       first(winner_name ORDER BY wins DESC, winner_name) AS top_winner,
       max(share) AS top_share, sum(wins * wins) / (sum(wins) * sum(wins)) AS concentration
FROM (
    SELECT item_category, winner_name, count(*) AS wins,
           count(*) / sum(count(*)) OVER (PARTITION BY item_category) AS share
    FROM bids
    WHERE item_category <> '' AND winner_name IS NOT NULL
    GROUP BY item_category, winner_name
)
GROUP BY ALL
