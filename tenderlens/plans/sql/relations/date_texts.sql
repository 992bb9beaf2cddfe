-- Every well-formed award date of the tables, as a timestamp.
SELECT text, try_strptime(text, '%d-%m-%Y %I:%M %p') AS moment
FROM (SELECT award_date AS text FROM offer_records UNION SELECT award_date FROM listings)
WHERE regexp_full_match(text, '\d\d-\d\d-\d{4} \d\d?:\d\d [AP]M')
