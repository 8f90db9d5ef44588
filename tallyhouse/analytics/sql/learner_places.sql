-- Every enrolment, registration and grant.
SELECT 'CHALLENGE' AS product_type, programobjectid AS product_id, learnerobjectid, read_time(joineddate) AS placed_at
FROM challenge_participants
UNION ALL SELECT 'EVENT', eventobjectid, learnerobjectid, read_time(createdat) FROM event_attendees
UNION ALL SELECT 'FOLDER', folderobjectid, learnerobjectid, read_time(createdat) FROM folder_access
