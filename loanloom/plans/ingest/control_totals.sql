SELECT
    table_name,
    column_name,
    CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
        ELSE lower(column_type) END AS data_type,
    count(*) AS n_rows,
    count(*) - count(cell) AS n_missing,
    coalesce(sum(if(column_type = 'VARCHAR', length(cell), abs(try_cast(cell AS DOUBLE)))), 0)
        AS control_total
FROM ${source_cells}
GROUP BY ALL
