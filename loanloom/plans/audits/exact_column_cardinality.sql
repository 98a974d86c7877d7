SELECT table_name, column_name, count(cell) AS n_values, count(DISTINCT cell) AS n_distinct
FROM ${source_cells}
GROUP BY ALL
