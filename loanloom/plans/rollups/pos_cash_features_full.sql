SELECT
    sk_id_curr,
    avg(months_balance) AS pop_cashmonths_balance_mean,
    max(months_balance) AS pop_cashmonths_balance_max,
    count(*) AS pop_cashmonths_balance_size,
    avg(sk_dpd) AS pop_cashsk_dpd_mean,
    max(sk_dpd) AS pop_cashsk_dpd_max,
    avg(sk_dpd_def) AS pop_cashsk_dpd_def_mean,
    max(sk_dpd_def) AS pop_cashsk_dpd_def_max,
    count(*) AS pos_count
FROM pos_cash_balance
GROUP BY sk_id_curr
