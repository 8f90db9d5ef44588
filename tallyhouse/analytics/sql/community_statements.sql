WITH monthly AS (
    SELECT communityobjectid, currency, date_trunc('month', transactioncreatedat)::DATE AS month_start,
        sum(greatest(amount_paid, 0)) AS paid, sum(greatest(-amount_paid, 0)) AS refunded,
        sum(if(ischargeback, greatest(amount_paid, 0), 0)) AS charged_back,
        round(paid - refunded - charged_back, 2) AS earned
    FROM distinct_transactions
    WHERE status = 'Success' AND amount_paid <> 0
    GROUP BY 1, 2, 3
)
SELECT *,
    round(sum(earned) OVER (PARTITION BY communityobjectid, currency ORDER BY month_start NULLS FIRST), 2)
        AS earned_to_date
FROM monthly
