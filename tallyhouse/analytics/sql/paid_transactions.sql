-- The transactions that went through and brought in money.
SELECT *, transactioncreatedat AS paid_at, date_trunc('month', transactioncreatedat)::DATE AS month_start
FROM stage_transactions
WHERE status = 'Success' AND amount_paid > 0
