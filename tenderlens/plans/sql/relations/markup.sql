-- The tags and texts of all stored pages. An element's content ends before its "stop".
WITH documents AS (
    SELECT DISTINCT 'result' AS source, fetch_id AS id, html FROM result_pages
    UNION ALL SELECT 'search', snapshot_id, html FROM listing_pages
), split AS (
    SELECT source, id, regexp_extract_all(
        html, '(?s)<!--.*?-->|<script.*?</script>|<style.*?</style>|<(?:[^>"]|"[^"]*")*>|[^<]+'
    ) AS tokens
    FROM documents
), stepped AS (
    SELECT *, regexp_extract(token, '^</?(\w+)', 1) AS tag,
           CASE WHEN tag IN ('', 'script', 'style', 'br', 'hr', 'img', 'input', 'link', 'meta')
                THEN 0 WHEN token LIKE '</%' THEN -1 ELSE 1 END AS step
    FROM (SELECT source, id, generate_subscripts(tokens, 1) AS start, unnest(tokens) AS token
          FROM split)
), nested AS (
    SELECT *, sum(step) OVER (PARTITION BY source, id ORDER BY start) + (step < 0)::INT AS depth
    FROM stepped
)
SELECT source, id, start, tag, token NOT LIKE '<%' AS is_text,
       lead(start) OVER (PARTITION BY source, id, depth, step = 0 ORDER BY start) AS stop,
       string_split(regexp_extract(token, '^<.* class="([^"]*)"', 1), ' ') AS classes,
       regexp_extract(token, '^<a .*href="([^"]*)"', 1) AS href,
       replace(replace(replace(replace(replace(
           CASE WHEN is_text THEN token
                WHEN token LIKE '% data-content=%'
                THEN regexp_extract(token, ' data-content="([^"]*)"', 1) END,
           '&nbsp;', chr(160)), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&') AS content
FROM nested
QUALIFY step = 1 OR is_text
