WITH label_columns AS (
    SELECT table_name, unnest(string_split(names, ' ')) AS column_name FROM (VALUES
        ('challenge', 'pricetype currency'),
        ('challenge_participants', 'status'),
        ('community_events', 'status type access pricetype currency'),
        ('event_attendees', 'status currency'),
        ('folder', 'pricetype currency'),
        ('folder_access', 'status'),
        ('raw_transaction', 'purchasetype transactiontype status currency originalcurrency'),
        ('raw_transaction', 'paymentprovider paymentmethod paymentbrand')
    ) AS listed(table_name, names)
), spellings AS (
    SELECT table_name, column_name, cells ->> column_name AS label, count(*) AS row_count
    FROM label_columns JOIN raw_rows USING (table_name)
    GROUP BY ALL
)
SELECT *, first(label) OVER alike AS usual_label
FROM spellings
WINDOW alike AS (PARTITION BY table_name, column_name, lower(trim(label, ' ')) ORDER BY row_count DESC, label)
QUALIFY label <> usual_label
