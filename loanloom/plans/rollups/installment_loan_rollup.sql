WITH loans AS (
    SELECT
        sk_id_curr,
        sk_id_prev,
        count(*) AS n_rows,
        avg(if(delay < 0, 0, delay)) AS mean_lateness,
        max(if(delay < 0, 0, delay)) AS worst_lateness,
        sum(amt_payment) AS paid
    FROM (SELECT *, days_entry_payment - days_instalment AS delay FROM installments_payments)
    GROUP BY ALL
)
SELECT
    loans.sk_id_curr,
    contract_type,
    count(*) AS n_loans,
    sum(n_rows)::BIGINT AS n_payments,
    avg(mean_lateness) AS days_past_due_mean,
    max(worst_lateness) AS days_past_due_max,
    sum(paid) AS amt_payment_sum
FROM loans
LEFT JOIN previous_application USING (sk_id_prev)
GROUP BY ALL
