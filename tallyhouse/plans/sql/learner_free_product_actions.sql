WITH free AS (
    SELECT _id AS programobjectid, list(title) AS titles FROM stage_challenges WHERE minamount = 0 GROUP BY ALL
)
SELECT learnerobjectid, count(DISTINCT programobjectid) AS free_challenges_joined,
    list_sort(list_distinct(flatten(list(titles)))) AS challenge_titles,
    min(joined_date) AS first_joined_date, max(joined_date) AS last_joined_date
FROM stage_challenge_participants JOIN free USING (programobjectid)
GROUP BY ALL
