WITH taken AS (
    SELECT *, count(*) OVER (PARTITION BY communityobjectid, entityobjectid) AS holders,
        count(DISTINCT learnerobjectid) OVER (PARTITION BY communityobjectid) AS audience
    FROM (
        SELECT DISTINCT communityobjectid, learnerobjectid, entityobjectid FROM raw_transaction WHERE status = 'Success'
    )
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT communityobjectid, a.entityobjectid AS product_a, b.entityobjectid AS product_b, count(*) AS learners_both,
    a.holders AS learners_a, b.holders AS learners_b, count(*) * a.audience / (a.holders * b.holders) AS lift
FROM taken a JOIN taken b USING (communityobjectid, learnerobjectid)
WHERE a.entityobjectid < b.entityobjectid
GROUP BY communityobjectid, product_a, product_b, a.holders, b.holders, a.audience
HAVING count(*) >= 2
