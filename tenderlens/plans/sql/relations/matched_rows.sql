-- The named technical rows, tidied, each with the financial row that it takes.
-- uses: name_texts, quotes
WITH technical AS (
    SELECT bid_id, row_idx, squashed AS vendor_name,
           trim(regexp_replace(status_flag, '[\t-\r\x1c-\x1f\x{85}\pZ]+', ' ', 'g')) AS status_flag,
           trim(regexp_replace(remarks, '[\t-\r\x1c-\x1f\x{85}\pZ]+', ' ', 'g')) AS remarks,
           count(*) OVER (PARTITION BY bid_id)::INTEGER AS num_bidders
    FROM (SELECT DISTINCT * FROM technical_rows) t
    LEFT JOIN name_texts ON text = t.vendor_name
)
SELECT t.*, q.row_idx AS quote_idx, q.vendor_rank, q.vendor_price,
       CASE WHEN q.row_idx IS NULL THEN 'none'
            WHEN lower(q.vendor_name) = lower(t.vendor_name) THEN 'exact'
            ELSE 'partial' END AS match_kind
FROM technical t
LEFT JOIN (SELECT * FROM quotes WHERE row_idx = last_idx) q
       ON q.bid_id = t.bid_id AND (contains(lower(q.vendor_name), lower(t.vendor_name))
                                   OR contains(lower(t.vendor_name), lower(q.vendor_name)))
WHERE t.vendor_name <> ''
QUALIFY row_number() OVER (PARTITION BY t.bid_id, t.row_idx ORDER BY match_kind, first_idx) = 1
