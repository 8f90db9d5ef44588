SELECT year, month, product_type, n AS total_transactions, positive AS paid_count, zero AS free_count,
    amount AS total_revenue,
    100 * amount / (SELECT nullif(round(sum(amount), 4), 0) FROM monthly_counts) AS revenue_percent
FROM monthly_counts
