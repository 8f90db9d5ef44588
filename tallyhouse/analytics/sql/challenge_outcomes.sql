SELECT challenge_id, count(*) AS participants, count(completed_date) AS completed,
    count(kicked_out_date) FILTER (completed_date IS NULL) AS kicked_out,
    participants - completed - kicked_out AS ongoing,
    count(declared_winner_date) AS winners,
    completed / participants AS completion_rate,
    median(completed_date::DATE - joined_date::DATE) AS median_days
FROM participations
GROUP BY challenge_id
