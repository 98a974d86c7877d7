SELECT sk_id_bureau, sk_id_curr, credit_active, months.* EXCLUDE sk_id_bureau
FROM bureau
LEFT JOIN (
    SELECT
        sk_id_bureau,
        count(*) AS months_balance_size,
        count(months_balance) AS months_known,
        min(months_balance) AS months_balance_min,
        max(months_balance) AS months_balance_max
    FROM bureau_balance
    GROUP BY sk_id_bureau
) AS months USING (sk_id_bureau)
