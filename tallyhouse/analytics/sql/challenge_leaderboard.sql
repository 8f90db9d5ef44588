SELECT challenge_id, (row_number() OVER ranking)::INTEGER AS place, learnerobjectid, points, completed_date
FROM participations
WHERE points IS NOT NULL
WINDOW ranking AS (PARTITION BY challenge_id ORDER BY points DESC, completed_date NULLS LAST, learnerobjectid)
QUALIFY place <= 10
