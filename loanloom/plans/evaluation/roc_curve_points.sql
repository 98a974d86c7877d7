SELECT DISTINCT
    score_name,
    score AS threshold,
    (sum(target) OVER descending)::BIGINT AS true_positives,
    (sum(1 - target) OVER descending)::BIGINT AS false_positives,
    true_positives / nullif(sum(target) OVER whole, 0) AS tpr,
    false_positives / nullif(sum(1 - target) OVER whole, 0) AS fpr
FROM ${outside_scores}
WHERE score IS NOT NULL
WINDOW
    whole AS (PARTITION BY score_name),
    descending AS (PARTITION BY score_name ORDER BY score DESC)
