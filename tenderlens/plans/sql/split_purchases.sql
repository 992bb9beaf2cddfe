-- uses: bids
WITH gaps AS (
    SELECT *, award_date > lag(award_date) OVER series + INTERVAL 336 HOUR AS is_break
    FROM bids
    WHERE has_buyer AND award_date IS NOT NULL AND item_category <> ''
    WINDOW series AS (PARTITION BY organisation, office, item_category ORDER BY award_date, bid_id)
), numbered AS (
    SELECT *, count(*) FILTER (is_break) OVER series AS burst
    FROM gaps
    WINDOW series AS (PARTITION BY organisation, office, item_category ORDER BY award_date, bid_id)
)
SELECT first(bid_id ORDER BY award_date, bid_id) AS first_bid_id, organisation, office,
       item_category, count(*) AS bids, min(award_date) AS started_at, max(award_date) AS ended_at,
       coalesce(sum(paid), 0) AS awarded_value
FROM numbered
GROUP BY organisation, office, item_category, burst
HAVING count(*) >= 3
