-- uses: markup, elements
WITH texts AS (
    SELECT id, start, regexp_replace(
        content, '^[\t-\r\x1c-\x1f\x{85}\pZ]+|[\t-\r\x1c-\x1f\x{85}\pZ]+$', '', 'g') AS text
    FROM markup
    WHERE source = 'result' AND is_text
), blocks AS (
    SELECT e.id, e.tag, e.start, e.stop
    FROM elements e
    JOIN (SELECT id, min(start) AS start FROM texts WHERE text LIKE '%Buyer Details%' GROUP BY id) h
      ON h.id = e.id AND h.start BETWEEN e.start AND e.stop
    WHERE source = 'result' AND text LIKE '%Name:%' AND text LIKE '%Ministry:%'
    QUALIFY e.start = max(e.start) OVER (PARTITION BY e.id)
), labelled AS (
    SELECT t.*, regexp_extract(
        text, '^(Name|Address|Ministry|Department|Organisation|Office|State):') AS label
    FROM texts t JOIN blocks b ON b.id = t.id AND t.start BETWEEN b.start AND b.stop
    WHERE text <> '' AND b.tag NOT IN ('body', 'html')
), settings AS (
    SELECT id AS fetch_id, start, label,
           CASE WHEN text <> label THEN regexp_replace(text, '^\w+:[\t-\r\x1c-\x1f\x{85}\pZ]*', '')
                WHEN lead(label) OVER page = '' THEN lead(text) OVER page END AS given
    FROM labelled
    WINDOW page AS (PARTITION BY id ORDER BY start)
)
SELECT fetch_id,
       coalesce(arg_max(given, start) FILTER (label = 'Name:'), '') AS buyer_name,
       coalesce(arg_max(given, start) FILTER (label = 'Address:'), '') AS address,
       coalesce(arg_max(given, start) FILTER (label = 'Ministry:'), '') AS ministry,
       coalesce(arg_max(given, start) FILTER (label = 'Department:'), '') AS department,
       coalesce(arg_max(given, start) FILTER (label = 'Organisation:'), '') AS organisation,
       coalesce(arg_max(given, start) FILTER (label = 'Office:'), '') AS office,
       coalesce(arg_max(given, start) FILTER (label = 'State:'), '') AS state
FROM result_pages LEFT JOIN settings USING (fetch_id)
WHERE html IS NOT NULL
GROUP BY fetch_id
