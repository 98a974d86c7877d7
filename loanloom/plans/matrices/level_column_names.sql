-- The level catalog up to the choice of a suffix for clashing names.
WITH histories AS (
    SELECT table_name AS source_name, column_name, category FROM ${string_index}
),
applications AS (
    SELECT DISTINCT 'application' AS source_name, column_name, category
    FROM ${application_categories}
    WHERE code_gender IS DISTINCT FROM 'XNA'
),
-- Every category column has a null level, even in a table without rows.
nulls AS (
    SELECT source_name, unnest(columns) AS column_name, NULL AS category
    FROM (
        VALUES
            ('application', [
                'contract_type', 'segment', 'education', 'family_status', 'occupation',
                'employer_sector'
            ]),
            ('bureau', ['credit_active', 'credit_currency', 'credit_type']),
            ('bureau_balance', ['status']),
            ('previous_application', [
                'name_contract_status', 'contract_type', 'loan_purpose', 'goods_category', 'channel'
            ]),
            ('pos_cash_balance', ['status']),
            ('credit_card_balance', ['status'])
    ) AS sources (source_name, columns)
),
named AS (
    SELECT
        *,
        format(
            CASE source_name
                WHEN 'application' THEN '{}'
                WHEN 'bureau' THEN 'bureau_balance_{}_mean'
                WHEN 'bureau_balance' THEN 'bureau_balance_{}_mean_mean'
                WHEN 'previous_application' THEN 'prev_app{}_mean'
                WHEN 'pos_cash_balance' THEN 'pop_cash{}_mean'
                WHEN 'credit_card_balance' THEN 'credit_card_{}_mean'
            END,
            column_name || '_' || coalesce(category, 'nan')
        ) AS raw_name,
        regexp_replace(raw_name, '\W', '', 'g') AS clean_name
    FROM (FROM histories UNION FROM applications UNION FROM nulls)
)
SELECT *, count(*) OVER (PARTITION BY lower(clean_name)) > 1 AS clashes FROM named
