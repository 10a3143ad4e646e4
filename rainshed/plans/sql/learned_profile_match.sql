-- Leaves out the model's score and prediction.
SELECT review_id, entity_id, adm4, same_place
FROM match_reviews
SEMI JOIN profile_merge USING (entity_id)
SEMI JOIN location_master USING (adm4)
WHERE right(entity_id, 1) IN ('0', '1', '2')
