-- Transactions by month and product type, counted by the sign of their amount.
SELECT year(transactioncreatedat) AS year, month(transactioncreatedat) AS month, purchasetype AS product_type,
    count(*) AS n,
    count(*) FILTER (amount_paid > 0) AS positive,
    count(*) FILTER (amount_paid = 0) AS zero,
    count(*) FILTER (amount_paid IS NULL) AS missing,
    sum(amount_paid) AS amount
FROM stage_transactions
GROUP BY ALL
