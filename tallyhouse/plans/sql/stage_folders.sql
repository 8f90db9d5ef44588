SELECT * EXCLUDE (prices),
    coalesce(list_string_agg([p ->> 'country' FOR p IN prices]), '') AS countryprice_countries,
    coalesce(list_string_agg([p ->> 'currency' FOR p IN prices]), '') AS countryprice_currencies,
    coalesce(list_string_agg(
        [p ->> 'localiseBasePrice' FOR p IN prices IF json_type(p, 'localiseBasePrice') = 'BOOLEAN']
    ), '') AS countryprice_localiseflags
FROM (SELECT *, read_entries(countrywiseprice) AS prices FROM folder)
