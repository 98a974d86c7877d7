SELECT
    sk_id_curr,
    count(DISTINCT sk_id_bureau) AS n_credits_reported,
    count(*) AS months_balance_size_sum,
    count(*) / count(DISTINCT sk_id_bureau) AS months_balance_size_mean,
    min(months_balance) AS months_balance_min_min,
    max(months_balance) AS months_balance_max_max
FROM bureau_balance JOIN bureau USING (sk_id_bureau)
GROUP BY sk_id_curr
