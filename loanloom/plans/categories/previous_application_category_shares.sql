SELECT
    sk_id_curr,
    column_name,
    category,
    count(*) / sum(count(*)) OVER (PARTITION BY sk_id_curr, column_name) AS share
FROM ${previous_application_categories}
GROUP BY sk_id_curr, column_name, category
