WITH numbers AS ${compact_matrix_cells},
texts AS (FROM ${application_categories} WHERE code_gender != 'XNA'),
layout AS (
    SELECT *, row_number() OVER (ORDER BY feature, n_rows DESC, category, gap)::INT - 1 AS slot
    FROM (
        SELECT column_name AS feature, category, count(*) AS n_rows
        FROM texts
        WHERE target IS NOT NULL AND category IS NOT NULL
        GROUP BY ALL
        UNION ALL BY NAME
        SELECT DISTINCT feature, unnest([false, true]) AS gap FROM numbers
    )
),
filled AS (
    SELECT sk_id_curr, target, slot, coalesce(value, 1) AS value
    FROM numbers JOIN layout ON layout.feature = numbers.feature AND gap = (value IS NULL)
    UNION ALL
    SELECT sk_id_curr, target, slot, 1
    FROM texts JOIN layout ON feature = column_name AND layout.category = texts.category
)
SELECT
    sk_id_curr,
    target,
    (SELECT count(*)::INT FROM layout) AS vector_size,
    list(slot ORDER BY slot) AS slots,
    list(value ORDER BY slot) AS slot_values
FROM filled
GROUP BY sk_id_curr, target
