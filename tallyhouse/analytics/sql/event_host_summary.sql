WITH hostings AS (
    SELECT DISTINCT _id AS eventobjectid,
        unnest(try_cast(try_cast(communities AS JSON) AS VARCHAR[])) AS communityobjectid
    FROM community_events
    WHERE _id IS NOT NULL
), visits AS (
    SELECT *, count(*) OVER (PARTITION BY communityobjectid, learnerobjectid) AS own_visits
    FROM hostings LEFT JOIN (
        SELECT DISTINCT eventobjectid, learnerobjectid FROM event_attendees WHERE status = 'CHECKED_IN'
    ) USING (eventobjectid)
    WHERE communityobjectid IS NOT NULL
)
SELECT communityobjectid, count(DISTINCT eventobjectid) AS events, count(learnerobjectid) AS visits,
    count(DISTINCT learnerobjectid) AS visitors,
    count(DISTINCT learnerobjectid) FILTER (own_visits > 1) AS returning_visitors
FROM visits
GROUP BY communityobjectid
