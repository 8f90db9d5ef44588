WITH offers AS (
    SELECT DISTINCT _id AS event_id, unnest(read_entries(paymentmethods)) ->> 'value' AS payment_method
    FROM community_events
    WHERE _id IS NOT NULL
), uses AS (
    SELECT entityobjectid AS event_id, paymentmethod AS payment_method, amount_paid
    FROM paid_transactions
    WHERE purchasetype = 'EVENT'
)
SELECT payment_method, count(DISTINCT offers.event_id) AS events_offering, count(amount_paid) AS payments,
    coalesce(sum(amount_paid), 0) AS revenue, count(*) FILTER (offers.event_id IS NULL) AS payments_not_offered
FROM offers FULL JOIN uses USING (event_id, payment_method)
WHERE payment_method IS NOT NULL
GROUP BY payment_method
