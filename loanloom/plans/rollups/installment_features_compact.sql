SELECT
    sk_id_curr,
    avg(amt_payment / nullif(amt_instalment, 0)) AS payment_percentage_mean,
    var_samp(amt_payment / nullif(amt_instalment, 0)) AS payment_percentage_variance,
    avg(if(delay > 0, delay, 0)) AS days_past_due_mean,
    max(if(delay > 0, delay, 0)) AS days_past_due_max,
    max(if(delay < 0, -delay, 0)) AS days_before_due_max,
    avg(num_instalment_version) AS num_instalment_version_mean,
    count(DISTINCT num_instalment_version) AS num_instalment_version_count,
    max(amt_payment) AS amt_payment_max,
    min(amt_payment) AS amt_payment_min,
    avg(amt_payment) AS amt_payment_mean,
    sum(amt_payment) AS amt_payment_sum,
    max(amt_instalment) AS amt_instalment_max,
    avg(amt_instalment) AS amt_instalment_mean,
    sum(amt_instalment) AS amt_instalment_sum,
    count(*) AS install_count
FROM (SELECT *, days_entry_payment - days_instalment AS delay FROM installments_payments)
GROUP BY sk_id_curr
