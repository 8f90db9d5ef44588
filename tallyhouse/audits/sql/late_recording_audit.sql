WITH delays AS (
    SELECT status, amount_paid, date_trunc('month', transactioncreatedat)::DATE AS month_start,
        (createdat::DATE - transactioncreatedat::DATE)::INTEGER AS days,
        createdat >= month_start + INTERVAL 1 MONTH AS is_late
    FROM distinct_transactions
    WHERE transactioncreatedat IS NOT NULL AND createdat IS NOT NULL
)
SELECT month_start, count(*) AS row_count, count(*) FILTER (is_late) AS late_rows,
    coalesce(sum(amount_paid) FILTER (is_late AND status = 'Success'), 0) AS late_revenue,
    list_sort(list(days))[(99 * count(*) + 99) // 100] AS p99_delay_days, max(days) AS longest_delay_days
FROM delays
GROUP BY month_start
