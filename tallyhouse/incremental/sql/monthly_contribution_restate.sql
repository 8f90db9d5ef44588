SELECT *,
    CASE previous_transactions
        WHEN 0 THEN 'NEW' WHEN total_transactions THEN 'UNCHANGED' ELSE 'RESTATED'
    END AS change_kind
FROM (
    SELECT *, (
        SELECT count(*) FROM stage_transactions
        WHERE (createdat IS NULL OR createdat < '2025-04-01')
            AND year(transactioncreatedat) IS NOT DISTINCT FROM s.year
            AND month(transactioncreatedat) IS NOT DISTINCT FROM s.month
            AND purchasetype IS NOT DISTINCT FROM s.product_type
    ) AS previous_transactions
    FROM product_contribution_summary s
)
