SELECT
    * EXCLUDE file_name,
    CASE
        WHEN line_id IS NULL THEN 'kept'
        WHEN sk_id_bureau IN (SELECT sk_id_bureau FROM bureau) THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM (FROM bureau UNION ALL BY NAME FROM ${bureau_csv_ingest})
QUALIFY row_number() OVER (
    PARTITION BY sk_id_bureau ORDER BY days_credit_update DESC NULLS LAST, line_id DESC NULLS LAST
) = 1
