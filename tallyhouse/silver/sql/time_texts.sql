-- The instant of every time text that occurs in the extracts.
SELECT text, CASE
    WHEN t SIMILAR TO '\d{9,10}' THEN make_timestamp(try_cast(t AS BIGINT) * 1000000)
    WHEN t SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ' THEN try_strptime(t, '%Y-%m-%dT%H:%M:%SZ')
    WHEN t SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-](0\d|1[0-7]):[0-5]\d'
        THEN try_strptime(t, '%Y-%m-%dT%H:%M:%S%z') AT TIME ZONE 'UTC'
    WHEN t SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
        THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') - INTERVAL 330 MINUTE
    WHEN t SIMILAR TO '\d{4}\.\d\d\.\d\d \d\d:\d\d'
        THEN try_strptime(t, '%Y.%m.%d %H:%M') - INTERVAL 330 MINUTE
    WHEN t SIMILAR TO '\d\d?/\d\d?/\d{4} \d\d:\d\d'
        THEN try_strptime(t, '%d/%m/%Y %H:%M') - INTERVAL 330 MINUTE
    WHEN t SIMILAR TO '\d\d-[A-Z]{3}-\d{4}' THEN try_strptime(t, '%d-%b-%Y')
END AS ts
FROM (
    SELECT text, upper(trim(text, ' ')) AS t
    FROM (
        SELECT placed_time AS text FROM ec_orders
        UNION SELECT txn_time FROM pos_transactions
        UNION SELECT event_time FROM order_events
        UNION SELECT request_time FROM rr_returns
        UNION SELECT receipt_time FROM rr_returns
        UNION SELECT created_time FROM customer_feedback
    )
)
