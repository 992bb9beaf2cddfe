-- uses: elements
WITH parts AS (
    SELECT * FROM elements WHERE source = 'search'
), cards AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY start)::INTEGER - 1 AS card_idx
    FROM parts
    WHERE 'card' IN classes
), placed AS (
    SELECT c.card_idx, e.*, string_agg(
        ' ' || array_to_string(around.classes, ' ') || ' ', '' ORDER BY around.start) AS path
    FROM cards c
    JOIN parts e ON e.id = c.id AND e.start BETWEEN c.start AND c.stop
    JOIN parts around ON around.id = c.id AND around.start >= c.start
                     AND around.start < e.start AND e.start < around.stop
    GROUP BY ALL
), found AS (
    SELECT id AS snapshot_id, card_idx,
           arg_min(text, start) FILTER (tag = 'a' AND path LIKE '% bid_no %') AS bid_link,
           list({'start': start, 'stop': stop, 'text': text} ORDER BY start)
               FILTER ('row' IN classes AND path LIKE '% card-body % col-md-4 %') AS item_rows,
           list({'start': start, 'text': tooltip} ORDER BY start)
               FILTER (tag = 'a' AND tooltip IS NOT NULL) AS tooltips,
           list(spaced_text ORDER BY start)
               FILTER ('row' IN classes AND path LIKE '% card-body % col-md-5 %') AS buyer_rows,
           arg_min(text, start)
               FILTER ('end_date' IN classes AND path LIKE '% card-body % col-md-3 %') AS end_date,
           arg_min(href, start)
               FILTER (regexp_matches(href, 'getBidResultView|getSinglePacketResultView')) AS link
    FROM placed
    GROUP BY ALL
), squashed AS (
    SELECT *, list_transform([
        bid_link,
        coalesce(
            list_filter(tooltips,
                        lambda t: t.start BETWEEN item_rows[1].start AND item_rows[1].stop)[1].text,
            replace(item_rows[1].text, 'Items:', '')),
        buyer_rows[2],
        replace(item_rows[2].text, 'Quantity:', ''),
        end_date
    ], lambda text: trim(regexp_replace(
        coalesce(text, ''), '[\t-\r\x1c-\x1f\x{85}\pZ]+', ' ', 'g'))) AS shown
    FROM found
)
SELECT snapshot_id, crawl_id, page_num, card_idx, shown[1] AS bid_id, shown[2] AS item_category,
       shown[3] AS buyer_name, shown[4] AS quantity, '' AS bid_value, shown[5] AS award_date,
       coalesce('https://tenders.example' || link, '') AS result_page_url
FROM squashed JOIN listing_pages USING (snapshot_id)
WHERE bid_id <> ''
