WITH segments (prefix, decision) AS (
    VALUES ('prev_app', NULL), ('pre_app_approved_', 'Approved'), ('pre_app_refused_', 'Refused')
),
applications AS (
    SELECT *, nullif(amt_credit / if(amt_application = 0, 0, amt_application), 'NaN') AS granted
    FROM previous_application
),
figures AS (
    SELECT
        sk_id_curr,
        prefix,
        max(granted) AS credit_app_percent_max,
        nullif(avg(granted), 'NaN') AS credit_app_percent_mean,
        max(hour_appr_process_start) AS hour_appr_process_start_max,
        avg(hour_appr_process_start) AS hour_appr_process_start_mean,
        max(rate_down_payment) AS rate_down_payment_max,
        avg(rate_down_payment) AS rate_down_payment_mean,
        max(days_decision) AS days_decision_max,
        avg(days_decision) AS days_decision_mean,
        avg(cnt_payment) AS cnt_payment_mean,
        coalesce(sum(cnt_payment), 0) AS cnt_payment_sum,
        max(amt_annuity) AS amt_annuity_max,
        avg(amt_annuity) AS amt_annuity_mean,
        max(amt_application) AS amt_application_max,
        avg(amt_application) AS amt_application_mean,
        max(amt_credit) AS amt_credit_max,
        avg(amt_credit) AS amt_credit_mean,
        max(amt_down_payment) AS amt_down_payment_max,
        avg(amt_down_payment) AS amt_down_payment_mean,
        max(amt_goods_price) AS amt_goods_price_max,
        avg(amt_goods_price) AS amt_goods_price_mean
    FROM applications
    JOIN segments ON decision IS NULL OR decision = name_contract_status
    GROUP BY ALL
)
SELECT *
FROM (
    SELECT DISTINCT sk_id_curr, unnest((SELECT list(prefix) FROM segments)) AS prefix
    FROM applications
)
LEFT JOIN figures USING (sk_id_curr, prefix)
