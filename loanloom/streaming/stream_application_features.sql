SELECT * EXCLUDE target FROM ${feature_matrix_compact} WHERE target IS NULL
