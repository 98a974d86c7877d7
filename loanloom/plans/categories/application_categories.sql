-- One row per application and category column.
SELECT sk_id_curr, target, code_gender, column_name, category
FROM (FROM application_train UNION ALL BY NAME FROM application_test)
UNPIVOT INCLUDE NULLS (
    category FOR column_name IN (
        contract_type, segment, education, family_status, occupation, employer_sector
    )
)
