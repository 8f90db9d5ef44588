-- The examples that the completion model scores.
SELECT learnerobjectid, challenge_id, joined_date, completed_date IS NOT NULL AS completed
FROM participations
WHERE joined_date >= '2025-01-01'
