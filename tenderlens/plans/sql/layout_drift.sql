-- uses: page_table_cells
WITH lines AS (
    SELECT fetch_id, string_agg(lower(cell_text), '|' ORDER BY cell_idx) AS header_line
    FROM page_table_cells
    WHERE row_idx = 0
    GROUP BY fetch_id, table_idx
)
SELECT date_trunc('month', fetched_at)::DATE AS fetch_month, header_line,
       count(DISTINCT fetch_id) AS page_count,
       min(fetch_month) OVER (PARTITION BY header_line) AS first_month,
       header_line LIKE '%seller%'
           AND regexp_matches(header_line, 'status|price|value|amount|rank') AS recognised
FROM lines JOIN result_pages USING (fetch_id)
WHERE regexp_matches(header_line, 'seller|status|price|value|amount|rank')
GROUP BY 1, 2
