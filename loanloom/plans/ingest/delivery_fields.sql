-- Every delivery line with its unquoted fields, and for each field the narrowest type it fits.
WITH records AS (
    SELECT
        line_id,
        file_name,
        line_text = '' OR starts_with(line_text, 'SK_ID_BUREAU') AS skipped,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS well_quoted,
        [
            nullif(if(piece[1] = '"', replace(piece[2:-3], '""', '"'), piece[:-2]), '')
            FOR piece IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),')
        ] AS fields
    FROM bureau_csv_lines
)
SELECT
    *,
    [
        CASE
            WHEN field IS NULL THEN NULL
            WHEN regexp_full_match(field, '-?\d+') AND try_cast(field AS INT) IS NOT NULL THEN 1
            WHEN regexp_full_match(field, '-?\d+') AND try_cast(field AS BIGINT) IS NOT NULL THEN 2
            WHEN regexp_full_match(field, '-?\d+(\.\d+)?([eE][+-]?\d+)?')
                AND isfinite(try_cast(field AS DOUBLE)) THEN 3
            ELSE 4
        END
        FOR field IN fields
    ] AS widths
FROM records
