SELECT
    sk_id_curr,
    nullif(avg(paid), 'NaN') AS install_paymentpayment_percentage_mean,
    CASE WHEN bool_and(isfinite(paid)) THEN var_samp(paid) FILTER (isfinite(paid)) END
        AS install_paymentpayment_percentage_var,
    avg(if(delay < 0, 0, delay)) AS install_paymentdays_past_due_mean,
    max(if(delay < 0, 0, delay)) AS install_paymentdays_past_due_max,
    avg(if(delay > 0, 0, -delay)) AS install_paymentdays_before_due_mean,
    max(if(delay > 0, 0, -delay)) AS install_paymentdays_before_due_max,
    count(DISTINCT num_instalment_version) AS install_paymentnum_instalment_version_nunique,
    max(amt_payment) AS install_paymentamt_payment_max,
    min(amt_payment) AS install_paymentamt_payment_min,
    avg(amt_payment) AS install_paymentamt_payment_mean,
    coalesce(sum(amt_payment), 0) AS install_paymentamt_payment_sum,
    max(amt_instalment) AS install_paymentamt_instalment_max,
    avg(amt_instalment) AS install_paymentamt_instalment_mean,
    coalesce(sum(amt_instalment), 0) AS install_paymentamt_instalment_sum,
    count(*) AS install_count
FROM (
    SELECT
        *,
        days_entry_payment - days_instalment AS delay,
        nullif(amt_payment / if(amt_instalment = 0, 0, amt_instalment), 'NaN') AS paid
    FROM installments_payments
)
GROUP BY sk_id_curr
