WITH numbers AS ${compact_matrix_cells},
medians AS (
    SELECT feature, list(value ORDER BY value)[(count(*) + 1) // 2] AS fill
    FROM numbers
    WHERE target IS NOT NULL AND value IS NOT NULL
    GROUP BY feature
),
texts AS (FROM ${application_categories} WHERE code_gender != 'XNA'),
levels AS (
    SELECT column_name, list(category ORDER BY n_rows DESC, category) AS known
    FROM (
        SELECT column_name, category, count(*) AS n_rows
        FROM texts
        WHERE target IS NOT NULL AND category IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY column_name
),
inputs AS (
    SELECT sk_id_curr, target, feature, coalesce(value, fill) AS number, value IS NULL AS gap
    FROM numbers JOIN medians USING (feature)
    UNION ALL
    SELECT
        sk_id_curr,
        target,
        column_name,
        coalesce(list_position(known, category) - 1, len(known)),
        category IS NULL
    FROM texts JOIN levels USING (column_name)
)
SELECT
    sk_id_curr,
    target,
    list(number ORDER BY feature) AS features,
    list(gap::INT ORDER BY feature) AS missing
FROM inputs
GROUP BY ALL
