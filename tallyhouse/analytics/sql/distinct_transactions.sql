-- The latest version of each id, and each distinct row that has none.
SELECT * EXCLUDE (identity) FROM (
    SELECT DISTINCT ON (identity) coalesce('id ' || _id, to_json(exported)::VARCHAR) AS identity, _id,
        read_time(updatedat) AS updatedat, status, read_number(amount_paid) AS amount_paid,
        read_time(transactioncreatedat) AS transactioncreatedat, learnerobjectid, entityobjectid, purchasetype,
        currency, communityobjectid, read_flag(ischargeback) AS ischargeback, read_time(createdat) AS createdat
    FROM raw_transaction exported
    ORDER BY ALL DESC NULLS LAST
)
