-- Every row of challenge and folder, under the purchase type that selects it.
SELECT kind, _id AS product_id, title AS entity_title, currency AS entity_currency,
    communityobjectid AS entity_community, read_number(minamount) AS entity_minamount,
    read_number(suggestedamount) AS entity_suggestedamount, read_number(amount) AS entity_amount,
    pricetype AS entity_pricetype
FROM (SELECT 'CHALLENGE' AS kind, * FROM challenge UNION ALL BY NAME SELECT 'FOLDER' AS kind, * FROM folder)
