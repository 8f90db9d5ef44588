-- The files of a complete delivery, with the table that each becomes and that table's name at the source.
SELECT * FROM (VALUES
    ('Challenge', 'Challenge.csv', 'challenge', 'challenge'),
    ('Challenge', 'Challenge Participants.csv', 'challenge_participants', 'challenge_participants'),
    ('Event', 'Events.csv', 'events', 'community_events'),
    ('Event', 'Event Attendees.csv', 'event_attendees', 'event_attendees'),
    ('Folder_access', 'Folder.csv', 'folder', 'folder'),
    ('Folder_access', 'Folder Access.csv', 'folder_access', 'folder_access'),
    ('Raw_transaction', 'Raw Transaction.csv', 'raw_transaction', 'raw_transaction')
) AS catalogue(folder_name, file_name, table_name, source_name)
