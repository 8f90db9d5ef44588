-- The enrolments in challenges that can be had for free.
SELECT * FROM stage_challenge_participants
WHERE programobjectid IN (SELECT _id FROM stage_challenges WHERE minamount = 0)
