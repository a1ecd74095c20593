-- uses: gold_star_schema_build
SELECT gold_table AS fact,
       fact NOT IN ('fact_store_sale_line', 'fact_return_line', 'fact_web_session',
                    'fact_web_page_event') AS rebuilt,
       row_count AS rows_before, row_count AS rows_after, 0::BIGINT AS row_delta
FROM gold_star_schema_build
WHERE table_kind = 'FACT'
