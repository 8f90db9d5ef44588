WITH entries AS (
    SELECT programobjectid AS challenge_id, learnerobjectid, unnest(read_items(items)) AS item
    FROM challenge_participants
    WHERE learnerobjectid IS NOT NULL
), audiences AS (
    SELECT challenge_id, count(*) AS audience FROM participations GROUP BY challenge_id
)
SELECT challenge_id, try_cast(item ->> 'index' AS INTEGER) AS checkpoint_index,
    count(DISTINCT learnerobjectid) AS learners_reached,
    count(DISTINCT learnerobjectid) FILTER ((item ->> 'completionStatus') = 'COMPLETED') AS learners_completed,
    learners_completed / max(audience) AS completed_share
FROM entries JOIN audiences USING (challenge_id)
WHERE checkpoint_index IS NOT NULL
GROUP BY 1, 2
