WITH RECURSIVE models AS (FROM saved_models WHERE run_id = (SELECT max(run_id) FROM saved_models)),
numbers AS (SELECT sk_id_curr, feature, value FROM ${full_matrix_cells} WHERE target IS NULL),
-- A level's raw name is the level between a head and a tail.
shares AS (
    SELECT sk_id_curr, column_name || '_' AS head, category, '' AS tail, 1::DOUBLE AS share
    FROM ${application_categories}
    UNION ALL
    SELECT
        sk_id_curr,
        'bureau_balance_' || column_name || '_',
        category,
        if(column_name = 'status', '_mean_mean', '_mean'),
        share
    FROM ${bureau_category_shares}
    UNION ALL
    SELECT sk_id_curr, 'prev_app' || column_name || '_', category, '_mean', share
    FROM ${previous_application_category_shares}
    UNION ALL
    SELECT
        sk_id_curr,
        if(table_name = 'pos_cash_balance', 'pop_cashstatus_', 'credit_card_status_'),
        status,
        '_mean',
        share
    FROM ${monthly_status_shares}
),
cells AS MATERIALIZED (
    FROM numbers
    UNION ALL
    SELECT sk_id_curr, feature, sum(if(feature = head || level || tail, share, 0))
    FROM (SELECT *, if(category IS NULL, 'nan', nullif(category, 'nan')) AS level FROM shares)
    JOIN (SELECT DISTINCT feature FROM saved_splits) ON starts_with(feature, head)
    GROUP BY ALL
),
walks AS (
    SELECT sk_id_curr, model_id, unnest(range(1, best_round + 1)) AS round_no, 1 AS node_no
    FROM (SELECT DISTINCT sk_id_curr FROM numbers), models
    UNION ALL
    SELECT
        sk_id_curr,
        model_id,
        round_no,
        2 * node_no + if(coalesce(value <= threshold, missing_left), 0, 1)
    FROM walks
    JOIN saved_splits USING (model_id, round_no, node_no)
    LEFT JOIN cells USING (sk_id_curr, feature)
),
sums AS (
    SELECT sk_id_curr, model_id, sum(leaf_value) AS leaf_sum
    FROM walks JOIN saved_leaves USING (model_id, round_no, node_no)
    GROUP BY ALL
)
SELECT
    sk_id_curr,
    preset,
    count(*)::INT AS n_models,
    avg(1 / (1 + exp(-base_margin - leaf_sum))) AS probability
FROM sums JOIN models USING (model_id)
GROUP BY ALL
