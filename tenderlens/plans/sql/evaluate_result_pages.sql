-- uses: extract_technical_rows, extract_financial_rows
WITH quoted AS (
    SELECT *, lower(vendor_name) AS name, min(row_idx) OVER same_name AS first_idx
    FROM extract_financial_rows
    WINDOW same_name AS (PARTITION BY fetch_id, lower(vendor_name))
    QUALIFY row_idx = max(row_idx) OVER same_name
)
SELECT t.fetch_id, t.row_idx, t.vendor_name, vendor_rank, vendor_price, status_flag, remarks,
       num_bidders
FROM extract_technical_rows t
LEFT JOIN quoted q
       ON q.fetch_id = t.fetch_id
      AND (contains(name, lower(t.vendor_name)) OR contains(lower(t.vendor_name), name))
QUALIFY row_number() OVER (PARTITION BY t.fetch_id, t.row_idx
                           ORDER BY name <> lower(t.vendor_name), first_idx) = 1
UNION ALL BY NAME
SELECT *, count(*) OVER (PARTITION BY fetch_id)::INTEGER AS num_bidders
FROM extract_financial_rows ANTI JOIN extract_technical_rows USING (fetch_id)
