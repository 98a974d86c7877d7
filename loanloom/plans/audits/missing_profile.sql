WITH counts AS (
    SELECT
        table_name,
        column_name,
        count(*) AS n_rows,
        count(*) - count(cell) AS missing_values,
        count(*) OVER (PARTITION BY table_name)::INT AS n_columns,
        10000 * missing_values // n_rows AS hundredths,
        2 * (10000 * missing_values % n_rows) - n_rows AS past_half
    FROM ${source_cells}
    GROUP BY table_name, column_name
)
SELECT
    table_name,
    column_name,
    missing_values,
    (hundredths + (past_half > 0 OR past_half = 0 AND hundredths % 2 = 1)::INT) / 100
        AS percent_missing,
    row_number() OVER (PARTITION BY table_name ORDER BY missing_values DESC, column_name)::INT
        AS missing_rank,
    n_columns,
    count(*) OVER (PARTITION BY table_name)::INT AS n_columns_missing
FROM counts
WHERE missing_values > 0
