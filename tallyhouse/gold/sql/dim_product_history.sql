WITH counted AS (
    SELECT *, (product_name, brand, category_code, standard_cost) AS state FROM pc_products
    QUALIFY change_id = max(change_id) OVER (PARTITION BY sku, changed_at)
), versions AS (
    SELECT * FROM counted
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY sku ORDER BY changed_at)
)
SELECT sku, (row_number() OVER history)::INT AS version_no, sha256(sku) AS product_key,
       product_name, brand, category_code,
       category.parent_code AS category_group, above.parent_code AS department, standard_cost,
       changed_at AT TIME ZONE 'UTC' AS valid_from,
       lead(valid_from) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM versions
LEFT JOIN ref_codes category ON category.code_set = 'CATEGORY' AND category.code = category_code
LEFT JOIN ref_codes above ON above.code_set = 'CATEGORY' AND above.code = category.parent_code
WINDOW history AS (PARTITION BY sku ORDER BY changed_at)
