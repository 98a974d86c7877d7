SELECT
    sk_id_curr,
    max(amt_credit / nullif(amt_application, 0)) AS credit_app_percent_max,
    avg(amt_credit / nullif(amt_application, 0)) AS credit_app_percent_mean,
    max(hour_appr_process_start) AS hour_appr_process_start_max,
    avg(hour_appr_process_start) AS hour_appr_process_start_mean,
    max(rate_down_payment) AS rate_down_payment_max,
    avg(rate_down_payment) AS rate_down_payment_mean,
    max(days_decision) AS days_decision_max,
    avg(days_decision) AS days_decision_mean,
    avg(cnt_payment) AS cnt_payment_mean,
    sum(cnt_payment) AS cnt_payment_sum,
    max(amt_application) AS amt_application_max,
    avg(amt_application) AS amt_application_mean,
    max(amt_credit) AS amt_credit_max,
    avg(amt_credit) AS amt_credit_mean,
    max(amt_down_payment) AS amt_down_payment_max,
    avg(amt_down_payment) AS amt_down_payment_mean,
    max(amt_goods_price) AS amt_goods_price_max,
    avg(amt_goods_price) AS amt_goods_price_mean,
    max(amt_annuity) AS prev_amt_annuity_max,
    avg(amt_annuity) AS prev_amt_annuity_mean
FROM previous_application
GROUP BY sk_id_curr
