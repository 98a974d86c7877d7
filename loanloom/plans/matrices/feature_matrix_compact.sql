SELECT
    sk_id_curr,
    cells.target,
    contract_type, segment, education, family_status, occupation, employer_sector,
    list(value ORDER BY feature) FILTER (block = 'application') AS application_features,
    list(value ORDER BY feature) FILTER (block = 'bureau') AS bureau_features,
    list(value ORDER BY feature) FILTER (block = 'previous_application')
        AS previous_application_features,
    list(value ORDER BY feature) FILTER (block = 'pos_cash') AS pos_cash_features,
    list(value ORDER BY feature) FILTER (block = 'installment') AS installment_features,
    list(value ORDER BY feature) FILTER (block = 'credit_card') AS credit_card_features
FROM ${compact_matrix_cells} AS cells
JOIN ${application_features_compact} USING (sk_id_curr)
GROUP BY ALL
