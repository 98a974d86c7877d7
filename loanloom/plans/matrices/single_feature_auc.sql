-- The AUC from the positives' mean mid-rank.
WITH cells AS (
    SELECT feature, target, round(value, 6) AS score
    FROM ${compact_matrix_cells}
    WHERE target IS NOT NULL
),
ranked AS (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
    FROM cells
    WINDOW ascending AS (PARTITION BY feature ORDER BY score NULLS LAST)
)
SELECT
    feature,
    count(score) FILTER (target = 1) AS n_positive,
    count(score) FILTER (target = 0) AS n_negative,
    (avg(mid_rank) FILTER (target = 1 AND score IS NOT NULL) - (n_positive + 1) / 2)
        / nullif(n_negative, 0) AS auc,
    greatest(auc, 1 - auc) AS strength
FROM ranked
GROUP BY feature
