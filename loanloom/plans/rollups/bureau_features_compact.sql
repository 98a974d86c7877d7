SELECT
    sk_id_curr,
    avg(days_credit_update) AS days_credit_update_mean,
    avg(days_credit_enddate) AS days_credit_enddate_mean,
    var_samp(days_credit) AS days_credit_var,
    avg(days_credit) AS days_credit_mean,
    avg(n_months) AS months_balance_size_mean,
    sum(n_months)::BIGINT AS months_balance_size_sum,
    avg(amt_credit_max_overdue) AS amt_credit_max_overdue_mean,
    avg(amt_credit_sum) AS amt_credit_sum_mean,
    sum(amt_credit_sum) AS amt_credit_sum_sum,
    avg(amt_credit_sum_debt) AS amt_credit_sum_debt_mean,
    sum(amt_credit_sum_debt) AS amt_credit_sum_debt_sum,
    avg(amt_credit_sum_overdue) AS amt_credit_sum_overdue_mean,
    avg(amt_credit_sum_limit) AS amt_credit_sum_limit_mean,
    sum(amt_credit_sum_limit) AS amt_credit_sum_limit_sum,
    avg(credit_day_overdue) AS credit_day_overdue_mean,
    max(amt_annuity) AS bureau_amt_annuity_max,
    avg(amt_annuity) AS bureau_amt_annuity_mean
FROM bureau
LEFT JOIN (
    SELECT sk_id_bureau, count(months_balance) AS n_months FROM bureau_balance GROUP BY ALL
) USING (sk_id_bureau)
GROUP BY sk_id_curr
