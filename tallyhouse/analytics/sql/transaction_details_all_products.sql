WITH products AS (
    SELECT DISTINCT ON (product_type, product_id) * FROM product_versions
    ORDER BY title DESC NULLS LAST, pricetype DESC NULLS LAST, minamount DESC NULLS LAST
)
SELECT _id AS transaction_id, learnerobjectid, purchasetype, entityobjectid, amount_paid,
    title AS entity_title, pricetype AS entity_pricetype, minamount AS entity_minamount,
    CASE
        WHEN product_id IS NOT NULL THEN 'MATCHED'
        WHEN purchasetype IN ('CHALLENGE', 'FOLDER', 'EVENT') THEN 'MISSING_PRODUCT'
        ELSE 'NO_CATALOGUE'
    END AS match_state
FROM stage_transactions LEFT JOIN products ON product_type = purchasetype AND product_id = entityobjectid
