-- uses: offers
WITH labelled AS (
    SELECT *, list_distinct(list_transform(
        regexp_extract_all(vendor_name, '\(([^()]*)\)', 1), lambda mark: nullif(trim(mark), '')
    )) AS marks
    FROM offers
    WHERE vendor_name IS NOT NULL
)
SELECT vendor_label, count(*) AS offers, count(DISTINCT vendor_name) AS named_vendors,
       count(*) FILTER (vendor_rank = 'L1') AS l1_offers,
       count(*) FILTER (rejected) AS rejected_offers, 100 * l1_offers / count(*) AS l1_pct
FROM (SELECT *, unnest(if(marks = [], [''], marks)) AS vendor_label FROM labelled)
GROUP BY vendor_label
