WITH lines AS (
    SELECT doc_id, source, number, content,
           trim(content, ' ' || chr(9) || chr(11) || chr(12) || chr(13) || chr(160)) AS line
    FROM (
        SELECT doc_id, source, unnest(parts) AS content, generate_subscripts(parts, 1) AS number
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
),
widespread AS (
    SELECT line, true AS removed FROM lines WHERE line <> ''
    GROUP BY line HAVING count(DISTINCT source) >= 10
)
SELECT doc_id, count(*)::INT AS n_lines, count(removed)::INT AS n_removed,
       coalesce(string_agg(content, chr(10) ORDER BY number) FILTER (removed IS NULL), '') AS text
FROM lines LEFT JOIN widespread USING (line)
GROUP BY doc_id
UNION ALL
SELECT doc_id, 0, 0, text FROM documents WHERE text IS NULL
