SELECT
    table_name,
    column_name,
    count(*) FILTER (try_cast(cell AS DOUBLE) = 365243) AS n_sentinel,
    count(*) - count(cell) AS n_missing,
    n_sentinel + n_missing AS n_missing_after,
    column_name IN (
        'days_employed', 'days_first_drawing', 'days_first_due', 'days_last_due_1st_version',
        'days_last_due', 'days_termination'
    ) AS is_placeholder
FROM ${source_cells}
WHERE column_type != 'VARCHAR'
GROUP BY table_name, column_name
HAVING n_sentinel > 0
