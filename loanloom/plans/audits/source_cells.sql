-- Every cell of the eight source tables as text, with the type of its column.
SELECT 'application_train' AS table_name, column_name, column_type, cell
FROM (SELECT COLUMNS(*)::VARCHAR FROM application_train)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
JOIN (DESCRIBE application_train) USING (column_name)
UNION ALL
SELECT 'application_test' AS table_name, column_name, column_type, cell
FROM (SELECT COLUMNS(*)::VARCHAR FROM application_test)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
JOIN (DESCRIBE application_test) USING (column_name)
UNION ALL
SELECT 'bureau' AS table_name, column_name, column_type, cell
FROM (SELECT COLUMNS(*)::VARCHAR FROM bureau)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
JOIN (DESCRIBE bureau) USING (column_name)
UNION ALL
SELECT 'bureau_balance' AS table_name, column_name, column_type, cell
FROM (SELECT COLUMNS(*)::VARCHAR FROM bureau_balance)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
JOIN (DESCRIBE bureau_balance) USING (column_name)
UNION ALL
SELECT 'previous_application' AS table_name, column_name, column_type, cell
FROM (SELECT COLUMNS(*)::VARCHAR FROM previous_application)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
JOIN (DESCRIBE previous_application) USING (column_name)
UNION ALL
SELECT 'pos_cash_balance' AS table_name, column_name, column_type, cell
FROM (SELECT COLUMNS(*)::VARCHAR FROM pos_cash_balance)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
JOIN (DESCRIBE pos_cash_balance) USING (column_name)
UNION ALL
SELECT 'installments_payments' AS table_name, column_name, column_type, cell
FROM (SELECT COLUMNS(*)::VARCHAR FROM installments_payments)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
JOIN (DESCRIBE installments_payments) USING (column_name)
UNION ALL
SELECT 'credit_card_balance' AS table_name, column_name, column_type, cell
FROM (SELECT COLUMNS(*)::VARCHAR FROM credit_card_balance)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
JOIN (DESCRIBE credit_card_balance) USING (column_name)
