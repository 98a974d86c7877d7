WITH coded AS (
    SELECT * REPLACE (
        coalesce(code_gender = 'M', false)::INT AS code_gender,
        coalesce(flag_own_car = 'Y', false)::INT AS flag_own_car,
        coalesce(flag_own_realty = 'Y', false)::INT AS flag_own_realty,
        nullif(days_employed, 365243) AS days_employed
    )
    FROM (FROM application_train UNION ALL BY NAME FROM application_test)
    WHERE code_gender != 'XNA'
)
SELECT
    COLUMNS(lambda name: name NOT LIKE 'flag_document_%' OR name = 'flag_document_3'),
    amt_annuity / nullif(amt_credit, 0) AS annuity_credit_ratio,
    amt_credit / nullif(amt_goods_price, 0) AS credit_goods_price_ratio,
    amt_credit / nullif(amt_income_total, 0) AS credit_income_ratio,
    days_employed / nullif(days_birth, 0) AS employed_to_birth_ratio,
    own_car_age * 365 / nullif(days_birth, 0) AS own_car_birth_ratio,
    own_car_age * 365 / nullif(days_employed, 0) AS own_car_employed_ratio,
    days_registration / nullif(days_birth, 0) AS registration_to_birth_ratio,
    days_last_phone_change / nullif(days_birth, 0) AS phone_change_to_birth_ratio,
    days_last_phone_change / nullif(days_registration, 0) AS phone_change_to_registration,
    days_id_publish / nullif(days_registration, 0) AS id_publish_to_registration,
    amt_annuity / nullif(1 + amt_income_total, 0) AS annuity_income_ratio,
    amt_income_total / nullif(1 + cnt_children::BIGINT, 0) AS income_divide_by_child,
    flag_own_car + flag_own_realty + flag_contact + flag_work_phone + flag_home_phone + flag_email
        AS new_live_ind_sum
FROM coded
