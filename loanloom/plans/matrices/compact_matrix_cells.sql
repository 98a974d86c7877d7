-- One row per applicant and numeric feature of the compact matrix.
WITH applications AS ${application_features_compact},
applicants AS (SELECT sk_id_curr, target FROM applications)
SELECT 'application' AS block, *
FROM (
    SELECT sk_id_curr, target, COLUMNS(* EXCLUDE (
        sk_id_curr, target,
        contract_type, segment, education, family_status, occupation, employer_sector
    ))::DOUBLE
    FROM applications
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (sk_id_curr, target))))
UNION ALL
SELECT 'bureau' AS block, *
FROM (
    SELECT sk_id_curr, target, COLUMNS(* EXCLUDE (sk_id_curr, target))::DOUBLE
    FROM applicants LEFT JOIN ${bureau_features_compact} USING (sk_id_curr)
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (sk_id_curr, target))))
UNION ALL
SELECT 'previous_application' AS block, *
FROM (
    SELECT sk_id_curr, target, COLUMNS(* EXCLUDE (sk_id_curr, target))::DOUBLE
    FROM applicants LEFT JOIN ${previous_application_features_compact} USING (sk_id_curr)
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (sk_id_curr, target))))
UNION ALL
SELECT 'pos_cash' AS block, *
FROM (
    SELECT sk_id_curr, target, COLUMNS(* EXCLUDE (sk_id_curr, target))::DOUBLE
    FROM applicants LEFT JOIN ${pos_cash_features_compact} USING (sk_id_curr)
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (sk_id_curr, target))))
UNION ALL
SELECT 'installment' AS block, *
FROM (
    SELECT sk_id_curr, target, COLUMNS(* EXCLUDE (sk_id_curr, target))::DOUBLE
    FROM applicants LEFT JOIN ${installment_features_compact} USING (sk_id_curr)
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (sk_id_curr, target))))
UNION ALL
SELECT 'credit_card' AS block, *
FROM (
    SELECT sk_id_curr, target, COLUMNS(* EXCLUDE (sk_id_curr, target))::DOUBLE
    FROM applicants LEFT JOIN ${credit_card_features_compact} USING (sk_id_curr)
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (sk_id_curr, target))))
