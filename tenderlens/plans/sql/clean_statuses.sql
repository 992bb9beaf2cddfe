SELECT status_flag AS raw_status,
       nullif(nullif(array_to_string(list_transform(
           regexp_extract_all(stripped, '\pL+|\PL*'),
           lambda run: upper(run[1]) || lower(run[2:])), ''), 'Nan'), 'None') AS clean_status,
       lower(stripped) IN ('disqualified', 'non-compliant') AS rejected,
       count(*) AS records
FROM (
    SELECT status_flag, regexp_replace(
        status_flag, '^[\t-\r\x1c-\x1f\x{85}\pZ]+|[\t-\r\x1c-\x1f\x{85}\pZ]+$', '', 'g') AS stripped
    FROM offer_records
)
WHERE status_flag IS NOT NULL
GROUP BY status_flag, stripped
