-- uses: page_table_cells
WITH headers AS (
    SELECT fetch_id, table_idx, string_agg(word, '|') AS line,
           min(cell_idx) FILTER (word LIKE '%seller%') AS seller_col,
           min(cell_idx) FILTER (word LIKE 'status%' AND word !~ '.*(emd|mii).*') AS status_col,
           min(cell_idx) FILTER (regexp_matches(word, 'remark|reason')) AS remarks_col,
           min(cell_idx) FILTER (regexp_matches(word, 'price|value|amount')) AS price_col,
           min(cell_idx) FILTER (regexp_matches(word, 'rank|position')) AS rank_col
    FROM (SELECT *, lower(cell_text) AS word FROM page_table_cells WHERE row_idx = 0)
    GROUP BY ALL
    HAVING seller_col IS NOT NULL
)
SELECT fetch_id, 'technical' AS table_kind, table_idx, seller_col, status_col, remarks_col
FROM headers
WHERE line LIKE '%status%' AND NOT regexp_matches(line, 'price|value')
QUALIFY table_idx = min(table_idx) OVER (PARTITION BY fetch_id)
UNION ALL BY NAME
SELECT fetch_id, 'financial' AS table_kind, table_idx, seller_col, price_col, rank_col
FROM headers
WHERE regexp_matches(line, 'price|value|amount|rank')
QUALIFY table_idx = min(table_idx) OVER (PARTITION BY fetch_id)
