WITH everyone AS (
    SELECT learnerobjectid AS learner FROM raw_transaction UNION SELECT learnerobjectid FROM learner_places
), profiles AS (
    SELECT
        EXISTS (SELECT 1 FROM challenge_participants WHERE learnerobjectid = learner) AS in_challenges,
        EXISTS (SELECT 1 FROM event_attendees WHERE learnerobjectid = learner) AS in_events,
        EXISTS (SELECT 1 FROM folder_access WHERE learnerobjectid = learner) AS in_folders,
        (SELECT sum(amount_paid) FROM paid_transactions WHERE learnerobjectid = learner) AS paid
    FROM everyone
    WHERE learner IS NOT NULL
)
SELECT in_challenges, in_events, in_folders, count(*) AS learners, count(paid) AS paying_learners,
    coalesce(sum(paid), 0) AS revenue
FROM profiles
GROUP BY ALL
