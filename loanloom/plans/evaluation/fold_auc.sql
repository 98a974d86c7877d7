WITH folds AS (
    SELECT
        score_name,
        fold,
        count(*) FILTER (target = 1) AS n_positive,
        count(*) FILTER (target = 0) AS n_negative,
        (avg(mid_rank) FILTER (target = 1) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc
    FROM (
        SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
        FROM ${outside_scores}
        WHERE score IS NOT NULL
        WINDOW ascending AS (PARTITION BY score_name, fold ORDER BY score)
    )
    GROUP BY score_name, fold
)
SELECT *, avg(auc) OVER (PARTITION BY score_name) AS mean_auc FROM folds
