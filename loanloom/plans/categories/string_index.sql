WITH cells AS (
    SELECT 'bureau' AS table_name, column_name, category
    FROM bureau
    UNPIVOT INCLUDE NULLS (
        category FOR column_name IN (credit_active, credit_currency, credit_type)
    )
    UNION ALL
    SELECT 'previous_application', column_name, category FROM ${previous_application_categories}
    UNION ALL SELECT 'bureau_balance', 'status', status FROM bureau_balance
    UNION ALL SELECT 'pos_cash_balance', 'status', status FROM pos_cash_balance
    UNION ALL SELECT 'credit_card_balance', 'status', status FROM credit_card_balance
)
SELECT
    *,
    count(*) AS n_rows,
    row_number() OVER (
        PARTITION BY table_name, column_name ORDER BY count(category) DESC, category
    )::INT - 1 AS category_index
FROM cells
GROUP BY table_name, column_name, category
