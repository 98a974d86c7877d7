WITH segments (prefix, state) AS (
    VALUES ('bureau_balance_', NULL), ('active_', 'Active'), ('closed_', 'Closed')
),
figures AS (
    SELECT
        bureau.sk_id_curr,
        prefix,
        avg(days_credit_update) AS days_credit_update_mean,
        avg(days_credit_enddate) AS days_credit_enddate_mean,
        var_samp(days_credit) AS days_credit_var,
        avg(days_credit) AS days_credit_mean,
        min(months_balance_min) AS months_balance_min_min,
        max(months_balance_max) AS months_balance_max_max,
        avg(months_balance_size) AS months_balance_size_mean,
        coalesce(sum(months_balance_size), 0)::BIGINT AS months_balance_size_sum,
        avg(amt_credit_max_overdue) AS amt_credit_max_overdue_mean,
        avg(amt_credit_sum) AS amt_credit_sum_mean,
        coalesce(sum(amt_credit_sum), 0) AS amt_credit_sum_sum,
        avg(amt_credit_sum_debt) AS amt_credit_sum_debt_mean,
        coalesce(sum(amt_credit_sum_debt), 0) AS amt_credit_sum_debt_sum,
        avg(amt_credit_sum_overdue) AS amt_credit_sum_overdue_mean,
        avg(amt_credit_sum_limit) AS amt_credit_sum_limit_mean,
        coalesce(sum(amt_credit_sum_limit), 0) AS amt_credit_sum_limit_sum,
        avg(credit_day_overdue) AS credit_day_overdue_mean,
        coalesce(sum(cnt_credit_prolong), 0)::BIGINT AS cnt_credit_prolong_sum,
        max(amt_annuity) AS amt_annuity_max,
        avg(amt_annuity) AS amt_annuity_mean
    FROM bureau
    JOIN ${bureau_credit_months} USING (sk_id_bureau)
    JOIN segments ON state IS NULL OR state = bureau.credit_active
    GROUP BY ALL
)
SELECT *
FROM (SELECT DISTINCT sk_id_curr, unnest((SELECT list(prefix) FROM segments)) AS prefix FROM bureau)
LEFT JOIN figures USING (sk_id_curr, prefix)
