WITH versions AS (
    SELECT _id AS enrolment_id, updated_date AS valid_from, max(status) AS status
    FROM stage_challenge_participants
    WHERE _id IS NOT NULL AND updated_date IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT * FROM versions
    WINDOW history AS (PARTITION BY enrolment_id ORDER BY valid_from)
    QUALIFY row_number() OVER history = 1 OR status IS DISTINCT FROM lag(status) OVER history
)
SELECT enrolment_id, valid_from, lead(valid_from) OVER (PARTITION BY enrolment_id ORDER BY valid_from) AS valid_to,
    status, valid_to IS NULL AS is_current
FROM changes
