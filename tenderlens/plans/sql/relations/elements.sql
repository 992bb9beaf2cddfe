-- The elements of all stored pages with the texts inside them.
-- uses: markup
SELECT e.source, e.id, e.start, e.stop, e.tag, e.classes, e.href, e.content AS tooltip,
       coalesce(string_agg(t.content, '' ORDER BY t.start), '') AS text,
       coalesce(string_agg(t.content, ' ' ORDER BY t.start), '') AS spaced_text
FROM markup e
LEFT JOIN (SELECT * FROM markup WHERE is_text) t
       ON t.source = e.source AND t.id = e.id AND t.start BETWEEN e.start AND e.stop
WHERE NOT e.is_text
GROUP BY ALL
