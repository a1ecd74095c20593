-- Each gateway and courier event once, with its tidy reference and its instant.
-- uses: time_texts
SELECT DISTINCT e.*, upper(trim(order_ref, ' ')) AS ref, t.ts
FROM order_events e
LEFT JOIN time_texts t ON t.text = e.event_time
