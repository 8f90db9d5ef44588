WITH flexible AS (
    SELECT product_type, product_id, max(suggestedamount) AS suggested_amount
    FROM product_versions
    WHERE pricetype = 'FLEXIBLE' AND suggestedamount > 0
    GROUP BY ALL
)
SELECT product_type, product_id, suggested_amount, count(*) AS purchases,
    count(*) FILTER (amount_paid = 0) AS paid_nothing,
    count(*) FILTER (amount_paid > 0 AND amount_paid < suggested_amount) AS paid_below,
    count(*) FILTER (amount_paid = suggested_amount) AS paid_suggested,
    count(*) FILTER (amount_paid > suggested_amount) AS paid_above,
    avg(amount_paid / suggested_amount) AS mean_paid_ratio
FROM flexible JOIN stage_transactions ON product_type = purchasetype AND product_id = entityobjectid
WHERE status = 'Success' AND amount_paid >= 0
GROUP BY product_type, product_id, suggested_amount
