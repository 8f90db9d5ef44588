WITH holdings AS (
    SELECT folderobjectid AS folder_id, learnerobjectid AS holder, min(read_time(createdat)) AS granted,
        first(status ORDER BY read_time(updatedat) DESC NULLS LAST, status DESC NULLS LAST) AS latest_status
    FROM folder_access
    WHERE learnerobjectid IS NOT NULL
    GROUP BY folderobjectid, learnerobjectid
), payers AS (
    SELECT DISTINCT entityobjectid AS folder_id, learnerobjectid AS holder, true AS paid
    FROM paid_transactions
    WHERE purchasetype = 'FOLDER'
)
SELECT folder_id, count(holder) AS holders, count(*) FILTER (latest_status = 'ACTIVE') AS active_holders,
    count(paid) AS paying_holders, min(granted) AS first_granted
FROM (SELECT DISTINCT _id AS folder_id FROM folder WHERE _id IS NOT NULL)
LEFT JOIN holdings USING (folder_id)
LEFT JOIN payers USING (folder_id, holder)
GROUP BY folder_id
