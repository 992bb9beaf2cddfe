-- uses: bids
SELECT organisation, office, winner_name, count(*) AS wins,
       sum(count(*)) OVER (PARTITION BY organisation, office)::BIGINT AS awards,
       wins / awards AS win_share, count(*) FILTER (named_vendors = 1) AS uncontested_wins,
       sum(count(*)) OVER (PARTITION BY winner_name)::BIGINT - wins AS wins_elsewhere
FROM bids
WHERE has_buyer AND winner_name IS NOT NULL
GROUP BY organisation, office, winner_name
QUALIFY wins >= 3 AND 4 * wins >= awards
