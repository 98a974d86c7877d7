SELECT
    *,
    count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY table_name, sk_id_curr) AS share
FROM (
    SELECT 'pos_cash_balance' AS table_name, sk_id_curr, status FROM pos_cash_balance
    UNION ALL
    SELECT 'credit_card_balance', sk_id_curr, status FROM credit_card_balance
)
GROUP BY table_name, sk_id_curr, status
