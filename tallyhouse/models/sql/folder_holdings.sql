-- Which learner has held which folder since when.
SELECT learnerobjectid, folderobjectid AS folder_id, min(read_time(createdat)) AS held_since
FROM folder_access
WHERE learnerobjectid IS NOT NULL AND folderobjectid IS NOT NULL
GROUP BY 1, 2
HAVING held_since IS NOT NULL
