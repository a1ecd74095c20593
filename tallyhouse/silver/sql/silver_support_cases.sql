-- uses: time_texts
WITH cases AS (
    SELECT * FROM customer_feedback LEFT JOIN time_texts ON text = created_time WHERE kind = 'CASE'
)
SELECT feedback_id AS case_id,
       if(is_duplicate_flag, coalesce(
           canonical_case_ref,
           (SELECT first(feedback_id ORDER BY ts NULLS LAST, feedback_id) FROM cases
            WHERE customer_id = c.customer_id AND order_id = c.order_id AND category = c.category),
           feedback_id
       ), feedback_id) AS canonical_case_id,
       ts AS opened_ts, category, channel, outcome,
       if(is_duplicate_flag, 'DUPLICATE_COMPLAINT_CASE', NULL) AS anomaly_reason_code,
       if(is_duplicate_flag, 'DEDUPED_CANONICAL_CASE', NULL) AS resolution_method
FROM cases c
