-- uses: offers
WITH customers AS (
    SELECT vendor_name, organisation, office, count(*) OVER (PARTITION BY vendor_name) AS buyers
    FROM (SELECT DISTINCT vendor_name, organisation, office FROM offers)
    WHERE organisation <> '' AND office <> ''
    QUALIFY buyers >= 5
)
SELECT a.vendor_name AS vendor_a, b.vendor_name AS vendor_b, count(*) AS shared_buyers,
       count(*) / (a.buyers + b.buyers - count(*)) AS similarity
FROM customers a JOIN customers b USING (organisation, office)
WHERE a.vendor_name < b.vendor_name
GROUP BY a.vendor_name, b.vendor_name, a.buyers, b.buyers
HAVING similarity >= 0.5
