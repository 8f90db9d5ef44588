-- One row per challenge and learner, with the earliest of each time and the best score.
SELECT programobjectid AS challenge_id, learnerobjectid, min(COLUMNS('_date$')), max(totalpoints) AS points
FROM stage_challenge_participants
WHERE programobjectid IS NOT NULL AND learnerobjectid IS NOT NULL
GROUP BY programobjectid, learnerobjectid
