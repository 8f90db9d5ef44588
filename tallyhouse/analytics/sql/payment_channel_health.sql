SELECT date_trunc('month', transactioncreatedat)::DATE AS month_start, paymentprovider, paymentmethod,
    count(DISTINCT _id) AS attempts,
    count(DISTINCT _id) FILTER (status = 'Success') AS successes,
    count(DISTINCT _id) FILTER (retrycount > 0) AS retries,
    count(DISTINCT _id) FILTER (ischargeback) AS chargebacks,
    successes / attempts AS success_rate
FROM stage_transactions
WHERE originalamount > 0 AND transactioncreatedat IS NOT NULL AND _id IS NOT NULL
GROUP BY 1, 2, 3
