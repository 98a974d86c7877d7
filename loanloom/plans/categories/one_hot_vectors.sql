WITH levels AS (
    SELECT column_name, list(category ORDER BY category_index) AS known
    FROM ${string_index}
    WHERE table_name = 'previous_application' AND category IS NOT NULL
    GROUP BY column_name
),
vectors AS (
    SELECT
        sk_id_prev,
        column_name,
        [(level IS NOT DISTINCT FROM category)::DOUBLE FOR level IN coalesce(known, [])] AS vector
    FROM ${previous_application_categories} LEFT JOIN levels USING (column_name)
)
SELECT
    sk_id_prev, name_contract_status, contract_type, loan_purpose, goods_category, channel,
    any_value(vector) FILTER (column_name = 'name_contract_status') AS name_contract_status_vec,
    any_value(vector) FILTER (column_name = 'contract_type') AS contract_type_vec,
    any_value(vector) FILTER (column_name = 'loan_purpose') AS loan_purpose_vec,
    any_value(vector) FILTER (column_name = 'goods_category') AS goods_category_vec,
    any_value(vector) FILTER (column_name = 'channel') AS channel_vec
FROM previous_application JOIN vectors USING (sk_id_prev)
GROUP BY ALL
