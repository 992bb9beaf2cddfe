-- uses: bids, rule_results
WITH months AS (
    SELECT date_trunc('month', award_date)::DATE AS award_month, reason,
           count(DISTINCT bid_id) AS bids, count(DISTINCT bid_id) FILTER (fires) AS flagged_bids,
           100 * flagged_bids / count(DISTINCT bid_id) AS flagged_pct
    FROM bids JOIN rule_results USING (bid_id)
    WHERE award_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT m.*, earlier.flagged_pct AS previous_pct
FROM months m
LEFT JOIN months earlier
       ON earlier.reason = m.reason AND earlier.award_month + INTERVAL 1 MONTH = m.award_month
