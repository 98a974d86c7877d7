WITH merged AS ${bureau_delivery_upsert},
changed AS (FROM merged WHERE outcome != 'kept'),
touched AS (
    SELECT sk_id_curr FROM changed
    UNION
    SELECT sk_id_curr FROM bureau SEMI JOIN changed USING (sk_id_bureau)
)
SELECT *, sk_id_curr IN (FROM touched) AS refreshed
FROM (WITH bureau AS (FROM merged) FROM ${bureau_features_compact})
