WITH learners AS (
    SELECT learnerobjectid, (max(max(paid_at)::DATE) OVER () - max(paid_at)::DATE)::INTEGER AS recency_days,
        count(*) AS frequency, round(sum(amount_paid), 2) AS monetary
    FROM paid_transactions
    WHERE learnerobjectid IS NOT NULL AND paid_at IS NOT NULL
    GROUP BY learnerobjectid
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM learners
