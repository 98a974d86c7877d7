WITH applicants AS (
    SELECT sk_id_curr FROM application_train UNION SELECT sk_id_curr FROM application_test
),
histories (table_name, key, whole_row) AS (
    SELECT 'bureau', sk_id_curr, t::TEXT FROM bureau AS t
    UNION ALL SELECT 'bureau_balance', sk_id_bureau, t::TEXT FROM bureau_balance AS t
    UNION ALL SELECT 'previous_application', sk_id_curr, t::TEXT FROM previous_application AS t
    UNION ALL SELECT 'pos_cash_balance', sk_id_curr, t::TEXT FROM pos_cash_balance AS t
    UNION ALL SELECT 'installments_payments', sk_id_curr, t::TEXT FROM installments_payments AS t
    UNION ALL SELECT 'credit_card_balance', sk_id_curr, t::TEXT FROM credit_card_balance AS t
),
keys AS (
    SELECT
        table_name,
        key,
        count(*) AS size,
        count(DISTINCT whole_row) AS n_different,
        NOT if(
            table_name = 'bureau_balance',
            key IN (SELECT sk_id_bureau FROM bureau),
            key IN (FROM applicants)
        ) AS orphan
    FROM histories
    GROUP BY table_name, key
)
SELECT
    table_name,
    coalesce(sum(size), 0)::BIGINT AS n_rows,
    count(key) AS n_keys,
    count(*) FILTER (orphan) AS n_orphan_keys,
    sum(if(orphan, size, 0))::BIGINT AS n_orphan_rows,
    coalesce(sum(size - n_different), 0)::BIGINT AS n_repeated_rows,
    first(key ORDER BY size DESC, key) AS top_key,
    max(size) AS top_key_rows
FROM unnest([
    'bureau', 'bureau_balance', 'previous_application',
    'pos_cash_balance', 'installments_payments', 'credit_card_balance'
]) AS names (table_name)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
