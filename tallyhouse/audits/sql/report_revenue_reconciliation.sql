WITH staged AS (
    SELECT purchasetype AS product_type, count(*) AS staged_rows, coalesce(sum(amount_paid), 0) AS staged_amount,
        count(*) FILTER (matches = 0 AND purchasetype IN ('CHALLENGE', 'FOLDER')) AS unmatched_rows,
        count(*) FILTER (matches > 1) AS multiplied_rows
    FROM (
        SELECT *, (
            SELECT count(*) FROM reported_products WHERE kind = purchasetype AND product_id = entityobjectid
        ) AS matches
        FROM stage_transactions
    )
    GROUP BY purchasetype
), reported AS (
    SELECT purchasetype AS product_type, count(*) AS n, sum(amount_paid) AS amount
    FROM enriched_transactions
    GROUP BY ALL
)
SELECT product_type, staged_rows, staged_amount, coalesce(n, 0) AS report_rows, coalesce(amount, 0) AS report_amount,
    unmatched_rows, multiplied_rows
FROM staged LEFT JOIN reported USING (product_type)
