-- The examples that the propensity model scores.
SELECT learnerobjectid, count(*) FILTER (transactioncreatedat < '2025-04-01') AS free_transactions,
    count(*) FILTER (amount_paid > 0 AND transactioncreatedat < '2025-07-01') > 0 AS converted
FROM stage_transactions
WHERE status = 'Success' AND learnerobjectid IS NOT NULL
GROUP BY learnerobjectid
HAVING free_transactions > 0 AND count(*) FILTER (amount_paid > 0 AND transactioncreatedat < '2025-04-01') = 0
