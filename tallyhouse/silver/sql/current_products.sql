SELECT *, list_sort(list_distinct(regexp_extract_all(lower(product_name), '[\pL\pN]+'))) AS words
FROM pc_products
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY changed_at DESC, change_id DESC) = 1
