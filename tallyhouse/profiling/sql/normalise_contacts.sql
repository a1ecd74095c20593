SELECT record_id, account_id, clean_email AS email, clean_phone AS phone,
       coalesce(trim(r.email, ' ') <> '', false) AND clean_email IS NULL AS email_rejected,
       coalesce(trim(r.phone, ' ') <> '', false) AND clean_phone IS NULL AS phone_rejected
FROM (
    SELECT *, ltrim(regexp_replace(phone, '[^0-9]', '', 'g'), '0') AS digits,
           if(trim(email, ' ') SIMILAR TO '[^@ ]+@[^@ ]+', lower(trim(email, ' ')), NULL)
               AS clean_email,
           CASE WHEN length(digits) = 10 THEN '+999' || digits
                WHEN length(digits) = 13 AND digits LIKE '999%' THEN '+' || digits END
                    AS clean_phone
    FROM account_records
    WHERE source_system IN ('LOYALTY', 'EC', 'POS')
) r
