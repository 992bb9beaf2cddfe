SELECT page_num, snapshot_id, crawl_id, fetched_at, strlen(html) AS html_bytes,
       sha256(html) AS html_sha256
FROM listing_pages
QUALIFY row_number() OVER (PARTITION BY page_num ORDER BY fetched_at DESC, snapshot_id DESC) = 1
