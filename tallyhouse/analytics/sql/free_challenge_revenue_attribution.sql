WITH credited AS (
    SELECT learnerobjectid, amount_paid, (
        SELECT programobjectid FROM free_enrolments e
        WHERE e.learnerobjectid = p.learnerobjectid
            AND joined_date < paid_at AND joined_date >= paid_at - INTERVAL 720 HOUR
        ORDER BY joined_date DESC, programobjectid
        LIMIT 1
    ) AS challenge_id
    FROM paid_transactions p
)
SELECT challenge_id, count(*) AS payments, count(DISTINCT learnerobjectid) AS payers, sum(amount_paid) AS revenue
FROM credited
GROUP BY challenge_id
