-- uses: page_table_cells, evaluation_layouts
SELECT fetch_id, row_idx,
       max(cell_text) FILTER (cell_idx = seller_col) AS vendor_name,
       max(nullif(try_cast(
           list_reduce([cell_text, '₹', ',', 'INR', 'Rs', 'Rs.', 'Cr.'],
                       lambda rest, mark: replace(rest, mark, '')) AS DOUBLE), 'NaN')
       ) FILTER (cell_idx = price_col) AS vendor_price,
       max(cell_text) FILTER (cell_idx = rank_col) AS vendor_rank
FROM page_table_cells JOIN evaluation_layouts USING (fetch_id, table_idx)
WHERE table_kind = 'financial' AND row_idx > 0
GROUP BY fetch_id, row_idx
HAVING vendor_name <> ''
