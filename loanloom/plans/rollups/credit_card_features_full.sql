SELECT
    sk_id_curr,
    max(months_balance) AS credit_card_months_balance_max,
    avg(months_balance) AS credit_card_months_balance_mean,
    var_samp(months_balance) AS credit_card_months_balance_var,
    max(balance) AS credit_card_balance_max,
    avg(balance) AS credit_card_balance_mean,
    var_samp(balance) AS credit_card_balance_var,
    max(credit_limit) AS credit_card_credit_limit_max,
    avg(credit_limit) AS credit_card_credit_limit_mean,
    var_samp(credit_limit) AS credit_card_credit_limit_var,
    max(drawings) AS credit_card_drawings_max,
    avg(drawings) AS credit_card_drawings_mean,
    var_samp(drawings) AS credit_card_drawings_var,
    max(cnt_drawings) AS credit_card_cnt_drawings_max,
    avg(cnt_drawings) AS credit_card_cnt_drawings_mean,
    var_samp(cnt_drawings) AS credit_card_cnt_drawings_var,
    max(minimum_due) AS credit_card_minimum_due_max,
    avg(minimum_due) AS credit_card_minimum_due_mean,
    var_samp(minimum_due) AS credit_card_minimum_due_var,
    max(payment) AS credit_card_payment_max,
    avg(payment) AS credit_card_payment_mean,
    var_samp(payment) AS credit_card_payment_var,
    max(sk_dpd) AS credit_card_sk_dpd_max,
    avg(sk_dpd) AS credit_card_sk_dpd_mean,
    var_samp(sk_dpd) AS credit_card_sk_dpd_var,
    max(sk_dpd_def) AS credit_card_sk_dpd_def_max,
    avg(sk_dpd_def) AS credit_card_sk_dpd_def_mean,
    var_samp(sk_dpd_def) AS credit_card_sk_dpd_def_var,
    count(*) AS credit_card_count
FROM credit_card_balance
GROUP BY sk_id_curr
