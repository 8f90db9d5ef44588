-- The rows of all seven raw tables, each as one JSON object.
SELECT 'challenge' AS table_name, _id, to_json(r) AS cells FROM challenge r
UNION ALL SELECT 'challenge_participants', _id, to_json(r) FROM challenge_participants r
UNION ALL SELECT 'community_events', _id, to_json(r) FROM community_events r
UNION ALL SELECT 'event_attendees', _id, to_json(r) FROM event_attendees r
UNION ALL SELECT 'folder', _id, to_json(r) FROM folder r
UNION ALL SELECT 'folder_access', _id, to_json(r) FROM folder_access r
UNION ALL SELECT 'raw_transaction', _id, to_json(r) FROM raw_transaction r
