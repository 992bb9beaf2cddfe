-- uses: bids
WITH dated AS (
    SELECT item_category, date_trunc('quarter', award_date)::DATE AS award_quarter, offers
    FROM bids
    WHERE item_category <> '' AND award_date IS NOT NULL
)
SELECT q.*, count(*) AS trailing_bids, avg(offers) AS trailing_avg_bidders
FROM (SELECT item_category, award_quarter, count(*) AS bids, avg(offers) AS avg_bidders
      FROM dated GROUP BY ALL) q
JOIN dated d ON d.item_category = q.item_category
            AND d.award_quarter BETWEEN q.award_quarter - INTERVAL 9 MONTH AND q.award_quarter
GROUP BY ALL
