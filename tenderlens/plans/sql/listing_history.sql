WITH compared AS (
    SELECT *,
           [item_category, buyer_name, quantity, bid_value, award_date, result_page_url] AS shown,
           shown IS DISTINCT FROM lag(shown) OVER sighted AS is_new
    FROM listings
    WHERE bid_id <> ''
    WINDOW sighted AS (PARTITION BY bid_id ORDER BY collected_at, listing_id)
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER sighted::INTEGER AS version_no
    FROM compared
    WINDOW sighted AS (PARTITION BY bid_id ORDER BY collected_at, listing_id)
)
SELECT bid_id, version_no, item_category, buyer_name, quantity, bid_value, award_date,
       result_page_url, min(collected_at) AS valid_from,
       lead(min(collected_at)) OVER (PARTITION BY bid_id ORDER BY version_no) AS valid_to,
       count(*) AS sightings
FROM numbered
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
