WITH reports AS (SELECT * FROM bureau_balance JOIN bureau USING (sk_id_bureau)),
per_credit AS (
    SELECT
        sk_id_curr,
        status,
        count(*) / sum(count(*)) OVER (PARTITION BY sk_id_bureau) AS fraction
    FROM reports
    GROUP BY sk_id_curr, sk_id_bureau, status
),
reported AS (SELECT sk_id_curr, count(DISTINCT sk_id_bureau) AS n_credits FROM reports GROUP BY ALL)
SELECT
    sk_id_curr,
    column_name,
    category,
    count(*) / sum(count(*)) OVER (PARTITION BY sk_id_curr, column_name) AS share
FROM bureau
UNPIVOT INCLUDE NULLS (category FOR column_name IN (credit_active, credit_currency, credit_type))
GROUP BY sk_id_curr, column_name, category
UNION ALL
SELECT sk_id_curr, 'status', status, sum(fraction) / n_credits
FROM per_credit JOIN reported USING (sk_id_curr)
GROUP BY sk_id_curr, status, n_credits
