SELECT
    line_id,
    file_name,
    fields[1]::BIGINT AS sk_id_bureau,
    fields[2]::BIGINT AS sk_id_curr,
    fields[3] AS credit_active,
    fields[4] AS credit_currency,
    fields[5] AS credit_type,
    fields[6]::DOUBLE AS days_credit,
    fields[7]::DOUBLE AS days_credit_enddate,
    fields[8]::DOUBLE AS days_credit_update,
    fields[9]::INT AS credit_day_overdue,
    fields[10]::INT AS cnt_credit_prolong,
    fields[11]::DOUBLE AS amt_credit_max_overdue,
    fields[12]::DOUBLE AS amt_credit_sum,
    fields[13]::DOUBLE AS amt_credit_sum_debt,
    fields[14]::DOUBLE AS amt_credit_sum_limit,
    fields[15]::DOUBLE AS amt_credit_sum_overdue,
    fields[16]::DOUBLE AS amt_annuity
FROM ${judged_delivery_lines}
WHERE outcome = 'accepted'
