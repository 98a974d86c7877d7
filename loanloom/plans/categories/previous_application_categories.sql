-- One row per earlier application and category column.
SELECT sk_id_prev, sk_id_curr, column_name, category
FROM previous_application
UNPIVOT INCLUDE NULLS (
    category FOR column_name IN (
        name_contract_status, contract_type, loan_purpose, goods_category, channel
    )
)
