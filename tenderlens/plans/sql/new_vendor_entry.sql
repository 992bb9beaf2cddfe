-- uses: offers
WITH dated AS (
    SELECT vendor_name, vendor_rank, date_trunc('quarter', award_date)::DATE AS active_quarter,
           min(active_quarter) OVER (PARTITION BY vendor_name) AS entry_quarter
    FROM offers
    WHERE vendor_name IS NOT NULL AND award_date IS NOT NULL
)
SELECT entry_quarter, active_quarter, entrants, count(DISTINCT vendor_name) AS active_vendors,
       count(DISTINCT vendor_name) FILTER (vendor_rank = 'L1') AS l1_vendors
FROM (SELECT *, count(DISTINCT vendor_name) OVER (PARTITION BY entry_quarter) AS entrants
      FROM dated)
GROUP BY ALL
