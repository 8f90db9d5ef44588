WITH mentions AS (
    SELECT 'raw_transaction' AS source_table, entityobjectid AS missing_id, learnerobjectid,
        CASE purchasetype WHEN 'CHALLENGE' THEN 'challenge' WHEN 'EVENT' THEN 'community_events'
        WHEN 'FOLDER' THEN 'folder' END AS target_table
    FROM raw_transaction
    UNION ALL SELECT 'challenge_participants', programobjectid, learnerobjectid, 'challenge' FROM challenge_participants
    UNION ALL SELECT 'event_attendees', eventobjectid, learnerobjectid, 'community_events' FROM event_attendees
    UNION ALL SELECT 'folder_access', folderobjectid, learnerobjectid, 'folder' FROM folder_access
)
SELECT source_table, target_table, missing_id, count(*) AS row_count, count(DISTINCT learnerobjectid) AS learners
FROM mentions
WHERE target_table IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM raw_rows WHERE table_name = target_table AND _id = missing_id)
GROUP BY ALL
