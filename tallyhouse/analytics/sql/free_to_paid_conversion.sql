WITH starts AS (
    SELECT learnerobjectid AS learner, min(joined_date) AS started_at
    FROM free_enrolments
    WHERE learnerobjectid IS NOT NULL AND joined_date IS NOT NULL
    GROUP BY ALL
), journeys AS (
    SELECT learner, started_at, min(paid_at) AS first_paid_at, sum(amount_paid) AS paid
    FROM starts LEFT JOIN paid_transactions ON learnerobjectid = learner AND paid_at > started_at
    WHERE NOT EXISTS (SELECT 1 FROM paid_transactions p WHERE p.learnerobjectid = learner AND p.paid_at <= started_at)
    GROUP BY learner, started_at
)
SELECT date_trunc('month', started_at)::DATE AS cohort_month, count(*) AS starters, count(paid) AS converted,
    converted / starters AS conversion_rate, avg(first_paid_at::DATE - started_at::DATE) AS mean_days_to_pay,
    coalesce(sum(paid), 0) AS revenue
FROM journeys
GROUP BY 1
