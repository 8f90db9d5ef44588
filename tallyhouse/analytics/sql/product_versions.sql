-- Every row of the three product tables.
SELECT product_type, _id AS product_id, title, pricetype, countrywiseprice,
    read_number(minamount) AS minamount, read_number(suggestedamount) AS suggestedamount
FROM (
    SELECT 'CHALLENGE' AS product_type, * FROM challenge
    UNION ALL BY NAME SELECT 'FOLDER' AS product_type, * FROM folder
    UNION ALL BY NAME SELECT 'EVENT' AS product_type, * FROM community_events
)
