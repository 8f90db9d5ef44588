-- The examples that the failure model scores.
SELECT _id AS transaction_id, transactioncreatedat, status = 'Failed' AS failed
FROM stage_transactions
WHERE status IN ('Success', 'Failed') AND originalamount > 0 AND transactioncreatedat >= '2025-01-01'
