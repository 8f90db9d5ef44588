SELECT learnerobjectid, sum(amount_paid) AS total_paid, count(transaction_id) AS transaction_count,
    count(*) FILTER (is_success) AS successful_tx_count, count(status) - successful_tx_count AS failed_tx_count
FROM enriched_transactions
GROUP BY learnerobjectid
