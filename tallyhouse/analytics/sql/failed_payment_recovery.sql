SELECT DISTINCT ON (1, 2, 3) f.learnerobjectid, f.entityobjectid, f.transactioncreatedat AS failed_at,
    p.paid_at AS recovered_at, p.amount_paid AS recovered_amount
FROM stage_transactions f
LEFT JOIN paid_transactions p ON p.learnerobjectid = f.learnerobjectid AND p.entityobjectid = f.entityobjectid
    AND p.paid_at > f.transactioncreatedat AND p.paid_at <= f.transactioncreatedat + INTERVAL 168 HOUR
WHERE f.status = 'Failed'
    AND f.learnerobjectid IS NOT NULL AND f.entityobjectid IS NOT NULL AND f.transactioncreatedat IS NOT NULL
ORDER BY p.paid_at, p.amount_paid DESC
