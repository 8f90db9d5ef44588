WITH starts AS (
    SELECT _id AS event_id, min(start_time) AS start_time FROM stage_events WHERE _id IS NOT NULL GROUP BY _id
), bookings AS (
    SELECT eventobjectid AS event_id, _id, list_contains(list(status), 'CANCELLED') AS is_cancelled,
        list_contains(list(status), 'CHECKED_IN') AS came, max(quantity) AS quantity, max(amount) AS amount
    FROM stage_event_attendees
    WHERE _id IS NOT NULL
    GROUP BY eventobjectid, _id
)
SELECT event_id, start_time, count(_id) AS registrations, count(*) FILTER (is_cancelled) AS cancelled,
    count(*) FILTER (came AND NOT is_cancelled) AS checked_in,
    coalesce(sum(quantity) FILTER (NOT is_cancelled), 0)::BIGINT AS tickets,
    coalesce(sum(amount) FILTER (NOT is_cancelled), 0)::BIGINT AS amount_total
FROM starts LEFT JOIN bookings USING (event_id)
GROUP BY event_id, start_time
