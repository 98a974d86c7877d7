SELECT
    sk_id_prev,
    sk_id_curr,
    nullif(COLUMNS('days_(first|last|termination).*'), 365243) AS "\0",
    list_sum(list_prepend(0, [
        (day = 365243)::INT FOR day IN list_value(*COLUMNS('days_(first|last|termination)'))
    ]))::INT AS n_replaced
FROM previous_application
