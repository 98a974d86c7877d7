-- One row per labelled applicant and outside score, with the fold by the id's remainder.
SELECT score_name, ((sk_id_curr % 5 + 5) % 5 + 1)::INT AS fold, target, score
FROM application_train
UNPIVOT INCLUDE NULLS (score FOR score_name IN (ext_score_1, ext_score_2, ext_score_3))
