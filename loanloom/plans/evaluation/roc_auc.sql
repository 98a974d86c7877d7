-- The AUC from the positives' mean mid-rank.
SELECT
    score_name,
    count(score) FILTER (target = 1) AS n_positive,
    count(score) FILTER (target = 0) AS n_negative,
    (avg(mid_rank) FILTER (target = 1 AND score IS NOT NULL) - (n_positive + 1) / 2)
        / nullif(n_negative, 0) AS auc
FROM (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
    FROM ${outside_scores}
    WINDOW ascending AS (PARTITION BY score_name ORDER BY score NULLS LAST)
)
GROUP BY score_name
