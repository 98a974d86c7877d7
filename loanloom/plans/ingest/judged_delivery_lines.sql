-- Every delivery line with its outcome. Widths 1 to 4 stand for int, bigint, double and string.
SELECT
    *,
    [2, 2, 4, 4, 4, 3, 3, 3, 1, 1, 3, 3, 3, 3, 3, 3] AS allowed,
    CASE
        WHEN skipped THEN 'skipped'
        WHEN NOT well_quoted THEN 'bad_quotes'
        WHEN len(fields) != 16 THEN 'field_count'
        WHEN list_bool_or([widths[place] > allowed[place] FOR place IN range(1, 17)])
            THEN 'bad_number'
        WHEN fields[1] IS NULL OR fields[2] IS NULL THEN 'missing_key'
        ELSE 'accepted'
    END AS outcome
FROM ${delivery_fields}
