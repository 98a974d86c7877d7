SELECT
    file_name,
    count(*) AS n_lines,
    count(*) FILTER (outcome = 'skipped') AS n_skipped,
    count(*) FILTER (outcome = 'accepted') AS n_accepted,
    count(*) FILTER (outcome = 'bad_quotes') AS n_bad_quotes,
    count(*) FILTER (outcome = 'field_count') AS n_field_count,
    count(*) FILTER (outcome = 'bad_number') AS n_bad_number,
    count(*) FILTER (outcome = 'missing_key') AS n_missing_key,
    min(line_id) FILTER (outcome NOT IN ('skipped', 'accepted')) AS first_rejected_line_id
FROM ${judged_delivery_lines}
GROUP BY file_name
