SELECT *
FROM ${credit_card_features_full}
JOIN (
    SELECT
        sk_id_curr,
        CASE count(*) FILTER (months_balance >= -1)
            WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated'
        END AS outcome
    FROM credit_card_balance
    GROUP BY sk_id_curr
) USING (sk_id_curr)
