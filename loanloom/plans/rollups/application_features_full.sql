WITH coded AS (
    SELECT
        * REPLACE (
            CASE code_gender WHEN 'M' THEN 1 WHEN 'F' THEN 0 END AS code_gender,
            CASE flag_own_car WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS flag_own_car,
            CASE flag_own_realty WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS flag_own_realty,
            nullif(days_employed, 365243) AS days_employed
        )
    FROM (FROM application_train UNION ALL BY NAME FROM application_test)
    WHERE code_gender IS DISTINCT FROM 'XNA'
),
-- A zero denominator may be -0.0, so it is replaced by a plain one to keep the numerator's sign.
quotients AS (
    SELECT
        sk_id_curr,
        amt_annuity / amt_credit AS annuity_credit_ratio,
        amt_credit / amt_goods_price AS credit_goods_price_ratio,
        amt_credit / amt_income_total AS credit_income_ratio,
        days_employed / days_birth AS employed_to_birth_ratio,
        own_car_age * 365 / days_birth AS own_car_birth_ratio,
        own_car_age * 365 / days_employed AS own_car_employed_ratio,
        days_registration / days_birth AS registration_to_birth_ratio,
        days_last_phone_change / days_birth AS phone_change_to_birth_ratio,
        days_last_phone_change / days_registration AS phone_change_to_registration,
        days_id_publish / days_registration AS id_publish_to_registration,
        amt_annuity / (1 + amt_income_total) AS annuity_income_ratio,
        amt_income_total / (1 + cnt_children::BIGINT) AS income_divide_by_child
    FROM (
        SELECT sk_id_curr, cnt_children, own_car_age,
            if(COLUMNS('^(amt|days)_.*') = 0, 0, COLUMNS('^(amt|days)_.*')) AS "\0"
        FROM coded
    )
),
documents AS (
    SELECT
        sk_id_curr,
        CASE WHEN count(flag) >= 4 THEN coalesce(kurtosis(flag), 0) END AS new_doc_ind_kurt
    FROM coded UNPIVOT INCLUDE NULLS (flag FOR name IN (COLUMNS('flag_document_')))
    GROUP BY sk_id_curr
)
SELECT
    kept.* EXCLUDE (contract_type, segment, education, family_status, occupation, employer_sector),
    nullif(COLUMNS(quotients.* EXCLUDE sk_id_curr), 'NaN'::DOUBLE) AS "\0",
    new_doc_ind_kurt,
    list_sum([
        0, flag_own_car, flag_own_realty, flag_contact, flag_work_phone, flag_home_phone, flag_email
    ])::INT AS new_live_ind_sum
FROM (
    SELECT COLUMNS(lambda name: name NOT LIKE 'flag_document_%' OR name = 'flag_document_3')
    FROM coded
) AS kept
JOIN quotients USING (sk_id_curr)
JOIN documents USING (sk_id_curr)
