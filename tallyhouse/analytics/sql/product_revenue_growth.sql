WITH monthly AS (
    SELECT month_start, purchasetype AS product_type, sum(amount_paid) AS revenue
    FROM paid_transactions
    WHERE paid_at IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    revenue / (SELECT sum(revenue) FROM monthly WHERE month_start = m.month_start) AS month_share,
    revenue / (
        SELECT sum(revenue) FROM monthly
        WHERE product_type IS NOT DISTINCT FROM m.product_type AND month_start + INTERVAL 1 MONTH = m.month_start
    ) AS growth_factor,
    (
        SELECT sum(revenue) FROM monthly
        WHERE product_type IS NOT DISTINCT FROM m.product_type AND month_start <= m.month_start
    ) AS running_revenue
FROM monthly m
