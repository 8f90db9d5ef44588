SELECT learnerobjectid, programobjectid AS challenge_id, title AS challenge_title, currency, minamount,
    suggestedamount, amount, joined_date, completed_date, status AS participant_status, completionpoint, totalpoints,
    num_items_completed,
    (completed_date::DATE - joined_date::DATE)::INTEGER AS participation_days,
    if(completed_date IS NULL, if(kicked_out_date IS NULL, 'ONGOING', 'KICKED_OUT'), 'COMPLETED') AS completion_status
FROM stage_challenge_participants LEFT JOIN stage_challenges offer ON offer._id = programobjectid
