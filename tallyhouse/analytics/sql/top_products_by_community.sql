WITH products AS (
    SELECT communityobjectid, purchasetype AS product_type, entityobjectid AS product_id, count(*) AS payments,
        round(sum(amount_paid), 2) AS revenue
    FROM paid_transactions
    WHERE communityobjectid IS NOT NULL AND purchasetype IS NOT NULL AND entityobjectid IS NOT NULL
    GROUP BY ALL
)
SELECT communityobjectid, (row_number() OVER ranking)::INTEGER AS place, product_type, product_id, payments, revenue,
    revenue / nullif(sum(revenue) OVER (PARTITION BY communityobjectid), 0) AS revenue_share
FROM products
WINDOW ranking AS (PARTITION BY communityobjectid ORDER BY revenue DESC, product_type, product_id)
QUALIFY place <= 5
