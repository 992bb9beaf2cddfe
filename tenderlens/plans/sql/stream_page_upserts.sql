-- uses: evaluate_result_pages
SELECT url, row_idx, fetch_id, vendor_name, vendor_rank, vendor_price, status_flag, remarks,
       num_bidders
FROM evaluate_result_pages
JOIN (SELECT DISTINCT fetch_id, url, fetched_at FROM result_pages) USING (fetch_id)
QUALIFY rank() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
