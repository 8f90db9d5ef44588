WITH parsed AS (
    SELECT *, read_time(starttime) AS starts, read_time(endtime) AS ends,
        read_entries(paymentmethods) AS methods, read_entries(countrywiseprice) AS prices
    FROM community_events
)
SELECT _id, title, description,
    if(starts IS NULL, NULL, least(greatest(starts, TIMESTAMP '1900-01-01'), TIMESTAMP '2100-01-01')) AS start_time,
    if(ends IS NULL, NULL, least(greatest(ends, TIMESTAMP '1900-01-01'), TIMESTAMP '2100-01-01')) AS end_time,
    livelink, recordinglink, read_flag(isactive) AS isactive, status, type, communities, access, currency, timezoneid,
    iscapacityset, maxquantityperpurchase, pricetype,
    read_number(suggestedamount) AS suggestedamount,
    read_number(minamount) AS minamount,
    coalesce(list_string_agg([m ->> 'value' FOR m IN methods]), '') AS paymentmethod_values,
    coalesce(list_string_agg([m ->> 'label' FOR m IN methods]), '') AS paymentmethod_labels,
    coalesce(list_string_agg([m ->> 'icon' FOR m IN methods]), '') AS paymentmethod_icons,
    coalesce(list_string_agg([p ->> 'country' FOR p IN prices]), '') AS countryprice_countries,
    coalesce(list_string_agg([p ->> 'currency' FOR p IN prices]), '') AS countryprice_currencies,
    coalesce(list_string_agg(
        [p ->> 'localiseBasePrice' FOR p IN prices IF json_type(p, 'localiseBasePrice') = 'BOOLEAN']
    ), '') AS countryprice_localiseflags,
    createdat
FROM parsed
