SELECT
    column_name,
    category,
    count(*) AS n_rows,
    sum(target)::BIGINT AS n_positive,
    avg(target) AS bad_rate,
    count(score) AS n_scored,
    (
        avg(mid_rank) FILTER (target = 1 AND score IS NOT NULL)
        - (count(score) FILTER (target = 1) + 1) / 2
    ) / nullif(count(score) FILTER (target = 0), 0) AS auc
FROM (
    SELECT
        *,
        ext_score_2 AS score,
        (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
    FROM application_train
    UNPIVOT INCLUDE NULLS (
        category FOR column_name IN (
            code_gender, flag_own_car, flag_own_realty,
            contract_type, segment, education, family_status, occupation, employer_sector
        )
    )
    WINDOW ascending AS (PARTITION BY column_name, category ORDER BY ext_score_2 NULLS LAST)
)
GROUP BY column_name, category
