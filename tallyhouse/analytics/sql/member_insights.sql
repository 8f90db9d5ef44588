WITH activity AS (
    SELECT learnerobjectid, true AS is_transaction, amount_paid, purchasetype, transactioncreatedat
    FROM stage_transactions
    UNION ALL BY NAME
    SELECT learnerobjectid, programobjectid, joined_date FROM free_enrolments
)
SELECT learnerobjectid, count(is_transaction) AS total_transactions,
    count(*) FILTER (amount_paid > 0) AS paid_transactions, sum(amount_paid) AS total_amount_spent,
    list_sort(list_distinct(list(purchasetype))) AS product_types, max(transactioncreatedat) AS last_transaction,
    count(DISTINCT programobjectid) AS free_challenges_joined, min(joined_date) AS first_joined_date
FROM activity
WHERE learnerobjectid IS NOT NULL
GROUP BY learnerobjectid
