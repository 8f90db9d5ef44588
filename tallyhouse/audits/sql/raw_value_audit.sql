WITH typed_columns AS (
    SELECT table_name, value_kind, unnest(string_split(names, ' ')) AS column_name FROM (VALUES
        ('challenge', 'time', 'createdat updatedat starttime endtime'),
        ('challenge', 'number', 'amount suggestedamount minamount'),
        ('challenge', 'whole', 'durationindays checkpointdurationindays'),
        ('challenge', 'flag', 'stepbystepunlocking areallcheckpointsnotempty enablecheckpointsubmissionafterdeadline'),
        ('challenge_participants', 'time', 'joineddate createdat updatedat'),
        ('challenge_participants', 'time', 'completeddate declaredwinnerdate kickedoutdate'),
        ('challenge_participants', 'whole', 'completionpoint totalpoints'),
        ('community_events', 'time', 'starttime endtime createdat'),
        ('community_events', 'number', 'suggestedamount minamount'),
        ('community_events', 'whole', 'maxquantityperpurchase'),
        ('community_events', 'flag', 'isactive iscapacityset'),
        ('event_attendees', 'time', 'createdat updatedat'),
        ('event_attendees', 'whole', 'amount quantity'),
        ('folder', 'time', 'createdat'),
        ('folder', 'number', 'amount suggestedamount minamount'),
        ('folder_access', 'time', 'createdat updatedat'),
        ('raw_transaction', 'time', 'transactioncreatedat createdat updatedat'),
        ('raw_transaction', 'number', 'originalamount amount_paid'),
        ('raw_transaction', 'whole', 'retrycount'),
        ('raw_transaction', 'flag', 'isrenewalpayment ischargeback')
    ) AS kinds(table_name, value_kind, names)
), texts AS (
    SELECT table_name, column_name, value_kind, cells IS NOT NULL AS is_row, cells ->> column_name AS cell
    FROM typed_columns LEFT JOIN raw_rows USING (table_name)
), readings AS (
    SELECT *, read_time(cell) AS t, read_number(cell) AS n, read_whole(cell) AS w, read_flag(cell) AS f FROM texts
)
SELECT table_name, column_name, value_kind,
    count(*) FILTER (is_row) AS row_count,
    count(*) FILTER (is_row AND cell IS NULL) AS null_count,
    count(cell) FILTER (
        CASE value_kind WHEN 'time' THEN t IS NULL WHEN 'number' THEN n IS NULL WHEN 'whole' THEN w IS NULL
        ELSE f IS NULL END
    ) AS unreadable_count,
    count(*) FILTER (value_kind = 'time' AND t NOT BETWEEN '1900-01-01' AND '2100-01-01') AS out_of_range_count,
    count(*) FILTER (value_kind = 'whole' AND w <> n) AS truncated_count
FROM readings
GROUP BY table_name, column_name, value_kind
