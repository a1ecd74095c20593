SELECT *, list_sort(list_distinct(regexp_extract_all(lower(title), '[\pL\pN]+'))) AS words
FROM listings
