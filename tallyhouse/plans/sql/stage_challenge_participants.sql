SELECT _id, learnerobjectid, programobjectid, status,
    read_time(joineddate) AS joined_date,
    read_time(createdat) AS created_date,
    read_time(updatedat) AS updated_date,
    read_time(completeddate) AS completed_date,
    read_time(declaredwinnerdate) AS declared_winner_date,
    read_time(kickedoutdate) AS kicked_out_date,
    read_whole(completionpoint) AS completionpoint,
    read_whole(totalpoints) AS totalpoints,
    items,
    coalesce(len(read_items(items)), -1)::INTEGER AS num_items_completed
FROM challenge_participants
