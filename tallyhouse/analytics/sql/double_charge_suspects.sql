WITH charges AS (
    SELECT DISTINCT _id AS transaction_id, learnerobjectid, entityobjectid, amount_paid, paid_at AS charged_at
    FROM paid_transactions
)
SELECT *, lag(transaction_id) OVER same_order AS previous_id, lag(charged_at) OVER same_order AS previous_at
FROM charges
WHERE COLUMNS(*) IS NOT NULL
WINDOW same_order AS (PARTITION BY learnerobjectid, entityobjectid, amount_paid ORDER BY charged_at, transaction_id)
QUALIFY previous_id <> transaction_id AND charged_at <= previous_at + INTERVAL 600 SECOND
