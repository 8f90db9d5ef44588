SELECT learnerobjectid, purchasetype AS product_type, count(*) AS total_transactions,
    count(*) FILTER (amount_paid > 0) AS paid_transactions,
    count(*) - count(*) FILTER (amount_paid <> 0) AS unpaid_transactions,
    sum(amount_paid) AS total_amount_spent,
    list_sort(list_distinct(list(status))) AS transaction_statuses,
    min(transactioncreatedat) AS first_transaction, max(transactioncreatedat) AS last_transaction
FROM stage_transactions
GROUP BY ALL
