-- Two names are one slip apart if they agree before and after a hole of one or no character.
-- uses: name_texts
WITH counted AS (
    SELECT name, count(*) AS records
    FROM offer_records JOIN name_texts ON text = vendor_name
    GROUP BY ALL
), holes AS (
    SELECT name, records, left(name, cut) AS head,
           unnest([substr(name, cut + 1), substr(name, cut + 2)]) AS tail
    FROM (SELECT *, unnest(range(length(name) + 1)) AS cut FROM counted)
)
SELECT DISTINCT a.name AS name_a, b.name AS name_b, a.records AS records_a, b.records AS records_b
FROM holes a JOIN holes b USING (head, tail)
WHERE a.name < b.name
