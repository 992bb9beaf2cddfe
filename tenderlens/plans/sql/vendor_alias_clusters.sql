-- uses: name_texts
WITH RECURSIVE named AS (
    SELECT bid_id, name, 'technical' AS side
    FROM technical_rows JOIN name_texts ON text = vendor_name
    UNION
    SELECT bid_id, name, 'financial' FROM financial_rows JOIN name_texts ON text = vendor_name
), links AS (
    SELECT DISTINCT a.name, b.name AS partner
    FROM named a JOIN named b USING (bid_id)
    WHERE a.side <> b.side AND (contains(a.name, b.name) OR contains(b.name, a.name))
), reached AS (
    SELECT name, name AS other FROM named WHERE name IS NOT NULL
    UNION
    SELECT r.name, l.partner FROM reached r JOIN links l ON l.name = r.other
)
SELECT name AS vendor_name, min(other) AS identity_name, count(*) AS identity_size
FROM reached
GROUP BY ALL
