-- uses: matched_rows, quotes
WITH served AS (
    SELECT q.*, (SELECT count(*) FROM matched_rows
                 WHERE bid_id = q.bid_id AND quote_idx = q.row_idx) AS rows_served
    FROM quotes q SEMI JOIN matched_rows USING (bid_id)
)
SELECT bid_id, row_idx, vendor_name,
       CASE WHEN row_idx < last_idx THEN 'overwritten'
            WHEN rows_served = 0 THEN 'unused' ELSE 'shared' END AS finding,
       rows_served, vendor_rank IS NOT DISTINCT FROM 'L1' AS is_l1
FROM served
WHERE rows_served <> 1
