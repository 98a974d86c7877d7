SELECT
    file_name,
    column_name,
    count(width) AS n_values,
    ['int', 'bigint', 'double', 'string'][coalesce(max(width), 4)] AS inferred_type
FROM (
    SELECT
        file_name,
        unnest((SELECT list(column_name) FROM (DESCRIBE bureau))) AS column_name,
        unnest(widths) AS width
    FROM ${delivery_fields}
    WHERE NOT skipped AND well_quoted AND len(fields) = 16
)
GROUP BY file_name, column_name
