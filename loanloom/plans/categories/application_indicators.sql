WITH cells AS (FROM ${application_categories} WHERE code_gender IS DISTINCT FROM 'XNA'),
levels AS (
    SELECT column_name, category AS level FROM cells UNION SELECT column_name, NULL FROM cells
),
lists AS (
    SELECT
        sk_id_curr,
        column_name,
        list((category IS NOT DISTINCT FROM level)::INT ORDER BY level NULLS LAST) AS flags
    FROM cells JOIN levels USING (column_name)
    GROUP BY ALL
)
SELECT
    sk_id_curr,
    any_value(flags) FILTER (column_name = 'contract_type') AS contract_type,
    any_value(flags) FILTER (column_name = 'segment') AS segment,
    any_value(flags) FILTER (column_name = 'education') AS education,
    any_value(flags) FILTER (column_name = 'family_status') AS family_status,
    any_value(flags) FILTER (column_name = 'occupation') AS occupation,
    any_value(flags) FILTER (column_name = 'employer_sector') AS employer_sector
FROM lists
GROUP BY sk_id_curr
