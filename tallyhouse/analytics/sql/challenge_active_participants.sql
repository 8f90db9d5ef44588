WITH stays AS (
    SELECT challenge_id, joined_date::DATE AS entry_day, least(completed_date, kicked_out_date)::DATE AS end_day,
        if(end_day IS NULL, NULL, greatest(end_day, entry_day)) AS departure_day
    FROM participations
    WHERE joined_date IS NOT NULL
), days AS (
    SELECT DISTINCT challenge_id, unnest([entry_day, departure_day]) AS activity_date FROM stays
)
SELECT challenge_id, activity_date,
    count(*) FILTER (entry_day = activity_date) AS entered,
    count(*) FILTER (departure_day = activity_date) AS departed,
    count(*) FILTER (entry_day <= activity_date AND coalesce(departure_day > activity_date, true)) AS active_at_close
FROM days JOIN stays USING (challenge_id)
WHERE activity_date IS NOT NULL
GROUP BY challenge_id, activity_date
