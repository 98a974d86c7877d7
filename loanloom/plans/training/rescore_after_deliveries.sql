WITH merged AS ${bureau_delivery_upsert},
changed AS (FROM merged WHERE outcome != 'kept'),
touched AS (
    SELECT sk_id_curr FROM changed
    UNION
    SELECT sk_id_curr FROM bureau SEMI JOIN changed USING (sk_id_bureau)
)
SELECT
    sk_id_curr,
    preset,
    earlier.probability AS probability_before,
    later.probability,
    sk_id_curr IN (FROM touched) AS rescored
FROM ${score_with_saved_model} AS earlier
JOIN (WITH bureau AS (FROM merged) FROM ${score_with_saved_model}) AS later
    USING (sk_id_curr, preset)
