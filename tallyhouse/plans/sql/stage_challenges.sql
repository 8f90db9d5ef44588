SELECT _id, title, currency, communityobjectid, pricetype,
    read_number(amount) AS amount,
    read_number(suggestedamount) AS suggestedamount,
    read_number(minamount) AS minamount,
    read_time(createdat) AS created_date,
    read_time(updatedat) AS updated_date,
    read_time(starttime) AS start_time,
    read_time(endtime) AS end_time,
    read_whole(durationindays) AS durationindays,
    read_whole(checkpointdurationindays) AS checkpointdurationindays,
    read_flag(stepbystepunlocking) AS stepbystepunlocking,
    read_flag(areallcheckpointsnotempty) AS areallcheckpointsnotempty,
    read_flag(enablecheckpointsubmissionafterdeadline) AS enablecheckpointsubmissionafterdeadline
FROM challenge
