-- The country prices of every event and folder row, as a list of structs.
SELECT product_type, product_id, [
    {
        'country': e ->> 'country',
        'currency': e ->> 'currency',
        'localiseBasePrice': if(
            json_type(e, 'localiseBasePrice') = 'BOOLEAN', (e ->> 'localiseBasePrice') = 'true', NULL
        )
    }
    FOR e IN read_entries(countrywiseprice)
] AS prices
FROM product_versions
WHERE product_type <> 'CHALLENGE'
