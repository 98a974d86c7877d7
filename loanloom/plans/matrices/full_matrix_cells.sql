-- One row per applicant and numeric feature of the full matrix, without indicators and shares.
WITH applications AS ${application_features_full},
applicants AS (SELECT sk_id_curr, target FROM applications)
SELECT 'application' AS block, *
FROM (
    SELECT sk_id_curr, target, COLUMNS(* EXCLUDE (sk_id_curr, target))::DOUBLE
    FROM applications
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (sk_id_curr, target))))
UNION ALL
SELECT 'bureau' AS block, sk_id_curr, target, prefix || name AS feature, value
FROM (
    SELECT sk_id_curr, target, prefix, COLUMNS(* EXCLUDE (sk_id_curr, target, prefix))::DOUBLE
    FROM (
        SELECT *, unnest(['bureau_balance_', 'active_', 'closed_']) AS prefix
        FROM applicants
    )
    LEFT JOIN ${bureau_features_full} USING (sk_id_curr, prefix)
) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (sk_id_curr, target, prefix))))
UNION ALL
SELECT 'previous_application' AS block, sk_id_curr, target, prefix || name AS feature, value
FROM (
    SELECT sk_id_curr, target, prefix, COLUMNS(* EXCLUDE (sk_id_curr, target, prefix))::DOUBLE
    FROM (
        SELECT *, unnest(['prev_app', 'pre_app_approved_', 'pre_app_refused_']) AS prefix
        FROM applicants
    )
    LEFT JOIN ${previous_application_features_full} USING (sk_id_curr, prefix)
) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (sk_id_curr, target, prefix))))
UNION ALL
SELECT 'pos_cash' AS block, *
FROM (
    SELECT sk_id_curr, target, COLUMNS(* EXCLUDE (sk_id_curr, target))::DOUBLE
    FROM applicants LEFT JOIN ${pos_cash_features_full} USING (sk_id_curr)
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (sk_id_curr, target))))
UNION ALL
SELECT 'installment' AS block, *
FROM (
    SELECT sk_id_curr, target, COLUMNS(* EXCLUDE (sk_id_curr, target))::DOUBLE
    FROM applicants LEFT JOIN ${installment_features_full} USING (sk_id_curr)
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (sk_id_curr, target))))
UNION ALL
SELECT 'credit_card' AS block, *
FROM (
    SELECT sk_id_curr, target, COLUMNS(* EXCLUDE (sk_id_curr, target))::DOUBLE
    FROM applicants LEFT JOIN ${credit_card_features_full} USING (sk_id_curr)
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (sk_id_curr, target))))
