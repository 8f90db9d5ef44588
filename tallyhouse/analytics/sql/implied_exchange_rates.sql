SELECT month_start, originalcurrency, currency AS settlement_currency, count(*) AS payments,
    sum(originalamount) / sum(amount_paid) AS weighted_rate, median(originalamount / amount_paid) AS median_rate,
    min(originalamount / amount_paid) AS min_rate, max(originalamount / amount_paid) AS max_rate
FROM paid_transactions
WHERE originalamount > 0 AND paid_at IS NOT NULL AND originalcurrency <> currency
GROUP BY ALL
