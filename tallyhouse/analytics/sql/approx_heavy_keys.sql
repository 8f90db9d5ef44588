WITH sightings AS (
    UNPIVOT (SELECT entityobjectid, communityobjectid, learnerobjectid FROM raw_transaction)
    ON COLUMNS(*) INTO NAME key_name VALUE key_value
)
SELECT key_name, key_value, (sum(count(*)) OVER (PARTITION BY key_name))::BIGINT AS total_rows,
    count(*) AS rows_estimate
FROM sightings
GROUP BY key_name, key_value
QUALIFY 100 * rows_estimate >= total_rows
