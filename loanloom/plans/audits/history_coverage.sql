SELECT
    sk_id_curr IN (SELECT sk_id_curr FROM bureau) AS has_bureau,
    sk_id_curr IN (SELECT sk_id_curr FROM previous_application) AS has_previous,
    sk_id_curr IN (SELECT sk_id_curr FROM pos_cash_balance) AS has_pos_cash,
    sk_id_curr IN (SELECT sk_id_curr FROM installments_payments) AS has_installments,
    sk_id_curr IN (SELECT sk_id_curr FROM credit_card_balance) AS has_credit_card,
    count(target) AS n_labelled,
    count(*) - count(target) AS n_unlabelled,
    count(*) FILTER (target = 1) AS n_positive,
    avg(target) AS bad_rate
FROM (FROM application_train UNION ALL BY NAME FROM application_test)
WHERE code_gender IS DISTINCT FROM 'XNA'
GROUP BY 1, 2, 3, 4, 5
