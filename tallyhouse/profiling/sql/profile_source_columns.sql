-- Columns are found from the rows, so this holds for extracts in which no table is empty.
-- uses: source_rows
WITH cells AS (
    SELECT table_name, column_name, content ->> column_name AS raw, CASE
        WHEN column_name SIMILAR TO '.*_(at|ts)' THEN epoch_us(try_cast(raw AS TIMESTAMPTZ))::TEXT
        WHEN column_name SIMILAR TO '.*(amount|_tax|_cost|_price)'
            THEN try_cast(raw AS DECIMAL(18, 2))::TEXT
        ELSE raw
    END AS value,
    if(json_type(content, column_name) = 'VARCHAR' AND value = raw,
       NULL, try_cast(value AS DECIMAL(38, 2))) AS magnitude
    FROM (SELECT *, unnest(json_keys(content)) AS column_name FROM source_rows)
    WHERE column_name NOT IN ('order_lines', 'status_history', 'txn_lines', 'refunds')
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count, distinct_count = row_count AS is_candidate_key,
       first(value ORDER BY magnitude, value) FILTER (value IS NOT NULL) AS min_value,
       last(value ORDER BY magnitude, value) FILTER (value IS NOT NULL) AS max_value
FROM cells
GROUP BY table_name, column_name
