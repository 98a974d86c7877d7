SELECT
    feature AS column_name,
    count(target) AS n_labelled,
    count(*) - count(target) AS n_unlabelled,
    count(target) > 0 AS dropped
FROM ${full_matrix_cells}
WHERE isinf(value)
GROUP BY feature
