-- uses: page_table_cells, evaluation_layouts
SELECT fetch_id, row_idx,
       max(cell_text) FILTER (cell_idx = seller_col) AS vendor_name,
       max(cell_text) FILTER (cell_idx = status_col) AS status_flag,
       max(cell_text) FILTER (cell_idx = remarks_col) AS remarks,
       count(*) OVER (PARTITION BY fetch_id)::INTEGER AS num_bidders
FROM page_table_cells JOIN evaluation_layouts USING (fetch_id, table_idx)
WHERE table_kind = 'technical' AND row_idx > 0
GROUP BY fetch_id, row_idx
QUALIFY vendor_name <> '' AND status_flag IS NOT NULL
