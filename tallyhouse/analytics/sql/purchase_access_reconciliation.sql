WITH purchases AS (
    SELECT purchasetype AS product_type, entityobjectid AS product_id, learnerobjectid
    FROM stage_transactions
    WHERE status = 'Success' AND purchasetype IN ('CHALLENGE', 'EVENT', 'FOLDER')
        AND (amount_paid IS NULL OR amount_paid >= 0)
), unmatched AS (
    SELECT *, 'PURCHASE_WITHOUT_ACCESS' AS issue
    FROM purchases ANTI JOIN learner_places USING (product_type, product_id, learnerobjectid)
    UNION ALL
    SELECT * EXCLUDE (placed_at), 'ACCESS_WITHOUT_PURCHASE'
    FROM learner_places ANTI JOIN purchases USING (product_type, product_id, learnerobjectid)
)
SELECT *, count(*) AS row_count FROM unmatched WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
