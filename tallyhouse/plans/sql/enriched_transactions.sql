-- The transaction report without the learner totals.
SELECT _id AS transaction_id, transactioncreatedat,
    strftime(transactioncreatedat, '%Y-%m-%d') AS transaction_date,
    month(transactioncreatedat)::INTEGER AS transaction_month,
    year(transactioncreatedat)::INTEGER AS transaction_year,
    transactiontype, purchasetype, purchasetype AS entity_type, entityobjectid,
    product.* EXCLUDE (kind, product_id),
    communityobjectid AS payer_community, learnerobjectid, originalcurrency, currency AS settlement_currency,
    originalamount, amount_paid, status, coalesce(status = 'Success', false) AS is_success,
    paymentprovider, paymentmethod, paymentbrand
FROM stage_transactions LEFT JOIN reported_products product ON kind = purchasetype AND product_id = entityobjectid
WHERE purchasetype IN ('CHALLENGE', 'FOLDER')
