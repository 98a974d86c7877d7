WITH applicants AS (
    SELECT sk_id_curr
    FROM (FROM application_train UNION ALL BY NAME FROM application_test)
    WHERE code_gender IS DISTINCT FROM 'XNA'
),
keys AS (
    SELECT 'application' AS stage, sk_id_curr FROM applicants
    UNION SELECT 'bureau', sk_id_curr FROM bureau
    UNION SELECT 'previous_application', sk_id_curr FROM previous_application
    UNION SELECT 'pos_cash', sk_id_curr FROM pos_cash_balance
    UNION SELECT 'installment', sk_id_curr FROM installments_payments
    UNION SELECT 'credit_card', sk_id_curr FROM credit_card_balance
    UNION SELECT 'matrix', sk_id_curr FROM applicants
),
levels AS ${level_column_names},
stages (stage, built_in_run, n_statistics, sources) AS (
    VALUES
        ('application', 1, 40, 'application'),
        ('bureau', 1, 60, 'bureau%'),
        ('previous_application', 1, 60, 'previous_application'),
        ('pos_cash', 2, 8, 'pos_cash_balance'),
        ('installment', 2, 15, 'installments_payments'),
        ('credit_card', 2, 28, 'credit_card_balance'),
        ('matrix', 2, 211, '%')
)
SELECT
    stage,
    built_in_run,
    count(sk_id_curr) AS n_rows,
    count(*) FILTER (sk_id_curr IN (FROM applicants)) AS n_matched,
    any_value(n_statistics + (SELECT count(*) FROM levels WHERE source_name LIKE sources))::INT
        AS n_features
FROM stages
LEFT JOIN keys USING (stage)
GROUP BY stage, built_in_run
