WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, source, text FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM (
        SELECT
            row_id,
            source,
            unnest(string_split(text, chr(10))) AS line,
            generate_subscripts(string_split(text, chr(10)), 1) AS position
        FROM numbered
    )
), judged AS (
    SELECT
        *,
        content <> '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 10 AS is_boilerplate
    FROM lines
), cleaned AS (
    SELECT
        row_id,
        coalesce(
            string_agg(line, chr(10) ORDER BY position) FILTER (WHERE NOT is_boilerplate), ''
        ) AS text,
        count(*) FILTER (WHERE is_boilerplate) AS lines_removed
    FROM judged
    GROUP BY row_id
)
SELECT doc_id, cleaned.text, coalesce(lines_removed, 0)::INTEGER AS lines_removed
FROM numbered
LEFT JOIN cleaned USING (row_id)
