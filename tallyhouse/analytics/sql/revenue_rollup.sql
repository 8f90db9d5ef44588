SELECT depth, currency,
    if(depth >= 2, communityobjectid, NULL) AS communityobjectid,
    if(depth >= 3, purchasetype, NULL) AS product_type,
    if(depth >= 4, date_trunc('month', transactioncreatedat)::DATE, NULL) AS month_start,
    count(*) AS transactions, count(DISTINCT learnerobjectid) AS learners, coalesce(sum(amount_paid), 0) AS net_revenue
FROM (SELECT *, unnest([1, 2, 3, 4]) AS depth FROM stage_transactions WHERE status = 'Success')
GROUP BY 1, 2, 3, 4, 5
