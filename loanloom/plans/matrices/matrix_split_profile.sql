SELECT
    feature,
    target IS NOT NULL AS labelled,
    count(*) AS n_rows,
    count(*) - count(value) AS n_missing,
    min(value) AS min_value,
    max(value) AS max_value,
    avg(value) AS mean_value,
    var_samp(value) AS var_value
FROM ${compact_matrix_cells}
GROUP BY ALL
