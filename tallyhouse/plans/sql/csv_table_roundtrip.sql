SELECT nullif(COLUMNS('.*'), '') AS '\0' FROM community_events
