-- Candidates are found from the rows, so this holds for extracts in which no table is empty.
-- uses: source_rows
WITH parents(parent_table, parent_column, also_named) AS (
    VALUES ('ec_orders', 'order_id', []), ('ec_orders', 'order_number', ['order_ref']),
           ('pos_transactions', 'txn_id', []), ('listings', 'listing_id', []),
           ('web_events', 'session_id', []), ('pc_products', 'sku', []),
           ('account_records', 'account_id', ['customer_id', 'seller_id', 'owner_seller_id'])
), held AS (
    SELECT table_name, name, parent_table, parent_column,
           upper(trim(content ->> name, ' ')) AS value, count(*) AS holders
    FROM (SELECT *, unnest(json_keys(content)) AS name FROM (SELECT DISTINCT * FROM source_rows))
    JOIN (SELECT *, unnest(also_named || [parent_column]) AS name FROM parents) USING (name)
    GROUP BY ALL
), keys AS (
    SELECT * FROM held
    WHERE table_name = parent_table AND name = parent_column AND value IS NOT NULL
)
SELECT c.table_name AS child_table, c.name AS child_column, c.parent_table, c.parent_column,
       count(c.value) AS child_values, count(k.value) AS matched_values,
       matched_values / nullif(child_values, 0) AS containment,
       coalesce(containment >= 0.9, false) AS confirmed,
       if(max(c.holders) FILTER (c.value IS NOT NULL) > 1, 'N:', '1:')
           || if(c.parent_column IN (SELECT name FROM keys WHERE holders > 1), 'N', '1')
               AS cardinality
FROM held c
LEFT JOIN keys k ON k.name = c.parent_column AND k.value = c.value
WHERE c.table_name <> c.parent_table
GROUP BY 1, 2, 3, 4
