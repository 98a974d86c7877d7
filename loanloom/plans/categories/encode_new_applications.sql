WITH cells AS ${application_categories},
levels AS (
    SELECT column_name, list(category ORDER BY n_rows DESC, category) AS known
    FROM (
        SELECT column_name, category, count(*) AS n_rows
        FROM cells
        WHERE target IS NOT NULL AND category IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY column_name
),
encoded AS (
    SELECT
        *,
        list_position(known, category) AS place,
        coalesce(place - 1, len(known), 0)::INT AS code
    FROM cells LEFT JOIN levels USING (column_name)
    WHERE target IS NULL
)
SELECT
    sk_id_curr,
    any_value(code) FILTER (column_name = 'contract_type') AS contract_type_idx,
    any_value(code) FILTER (column_name = 'segment') AS segment_idx,
    any_value(code) FILTER (column_name = 'education') AS education_idx,
    any_value(code) FILTER (column_name = 'family_status') AS family_status_idx,
    any_value(code) FILTER (column_name = 'occupation') AS occupation_idx,
    any_value(code) FILTER (column_name = 'employer_sector') AS employer_sector_idx,
    (count(category) - count(place))::INT AS n_unseen
FROM encoded
GROUP BY sk_id_curr
