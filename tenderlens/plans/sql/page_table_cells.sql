-- uses: elements
WITH parts AS (
    SELECT * FROM elements WHERE source = 'result'
), table_rows AS (
    SELECT t.id, t.table_idx, r.start, r.stop,
           r.start = min(r.start) OVER (PARTITION BY t.id, t.table_idx) AS is_header
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY start) - 1 AS table_idx
          FROM parts WHERE tag = 'table') t
    JOIN parts r ON r.id = t.id AND r.tag = 'tr' AND r.start BETWEEN t.start AND t.stop
)
SELECT r.id AS fetch_id, table_idx::INTEGER AS table_idx,
       dense_rank() OVER (PARTITION BY r.id, table_idx ORDER BY r.start)::INTEGER
           - bool_or(is_header) OVER (PARTITION BY r.id, table_idx)::INTEGER AS row_idx,
       row_number() OVER (PARTITION BY r.id, table_idx, r.start ORDER BY c.start)::INTEGER
           - 1 AS cell_idx,
       trim(regexp_replace(c.text, '[\t-\r\x1c-\x1f\x{85}\pZ]+', ' ', 'g')) AS cell_text
FROM table_rows r
JOIN parts c ON c.id = r.id AND c.tag IN ('td', 'th') AND c.start BETWEEN r.start AND r.stop
