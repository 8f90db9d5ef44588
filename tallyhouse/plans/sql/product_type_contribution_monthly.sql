-- Halves are rounded up in whole numbers, out of reach of floating-point error.
SELECT year, month, product_type, n AS total_product_actions, positive AS paid_product_actions,
    zero + missing AS free_product_actions,
    ((20000 * positive + n) // (2 * n)) / 100 AS paid_percentage,
    ((20000 * (zero + missing) + n) // (2 * n)) / 100 AS free_percentage
FROM monthly_counts
ORDER BY ALL NULLS FIRST
