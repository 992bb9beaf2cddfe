-- The page records after cleaning, with the flags that do not depend on the listing.
-- uses: page_records
WITH cleaned AS (
    SELECT * REPLACE (
        nullif(nullif(upper(vendor_name), 'NAN'), 'NONE') AS vendor_name,
        nullif(nullif(upper(winner_name), 'NAN'), 'NONE') AS winner_name,
        nullif(nullif(array_to_string(list_transform(
            regexp_extract_all(status_flag, '\pL+|\PL*'),
            lambda run: upper(run[1]) || lower(run[2:])), ''), 'Nan'), 'None') AS status_flag,
        coalesce(vendor_rank, 'Unknown') AS vendor_rank,
        coalesce(remarks, '') AS remarks)
    FROM page_records
)
SELECT *,
       count(*) OVER (PARTITION BY fetch_id, vendor_name) > 1 AS duplicate_vendor_flag,
       concat_ws('; ',
           CASE WHEN winner_price <= 0 THEN 'Negative/Zero winner_price' END,
           CASE WHEN vendor_price <= 0 THEN 'Negative/Zero vendor_price' END,
           CASE WHEN winner_price > min(vendor_price) OVER page + 0.01::DOUBLE
                THEN 'Winner price > minimum vendor price' END,
           CASE WHEN NOT bool_or(vendor_rank = 'L1') OVER page THEN 'Missing L1 vendor in bid' END
       ) AS anomaly_reason
FROM cleaned
WINDOW page AS (PARTITION BY fetch_id)
