WITH activity AS (
    SELECT learnerobjectid, transactioncreatedat::DATE AS active_on FROM stage_transactions
    UNION
    SELECT learnerobjectid, placed_at::DATE FROM learner_places
), days AS (
    SELECT DISTINCT active_on AS activity_date FROM activity WHERE learnerobjectid IS NOT NULL
)
SELECT activity_date,
    count(DISTINCT learnerobjectid) FILTER (active_on = activity_date) AS active_1d,
    count(DISTINCT learnerobjectid) FILTER (active_on >= activity_date - 6) AS active_7d,
    count(DISTINCT learnerobjectid) AS active_30d
FROM days JOIN activity ON active_on BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date
