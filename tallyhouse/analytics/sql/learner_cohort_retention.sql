WITH activity AS (
    SELECT learnerobjectid, amount_paid,
        date_trunc('month', min(transactioncreatedat) OVER (PARTITION BY learnerobjectid))::DATE AS cohort_month,
        date_diff('month', cohort_month, transactioncreatedat::DATE)::INTEGER AS age
    FROM stage_transactions
    WHERE status = 'Success' AND learnerobjectid IS NOT NULL AND transactioncreatedat IS NOT NULL
)
SELECT cohort_month, months_since, count(DISTINCT learnerobjectid) AS cohort_size,
    count(DISTINCT learnerobjectid) FILTER (age = months_since) AS active_learners,
    active_learners / cohort_size AS retention,
    coalesce(sum(amount_paid) FILTER (age <= months_since), 0) / cohort_size AS value_per_learner
FROM (SELECT DISTINCT cohort_month, age AS months_since FROM activity) JOIN activity USING (cohort_month)
GROUP BY cohort_month, months_since
