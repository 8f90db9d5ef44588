WITH records AS (
    PIVOT (SELECT * FROM loaded_cells WHERE table_name = 'events')
    ON column_name IN (
        '_id', 'title', 'description', 'starttime', 'endtime', 'livelink', 'recordinglink', 'isactive', 'status',
        'type', 'communities', 'access', 'currency', 'timezoneid', 'iscapacityset', 'maxquantityperpurchase',
        'pricetype', 'suggestedamount', 'minamount', 'paymentmethods', 'countrywiseprice'
    )
    USING max(cell_value)
    GROUP BY export_id, file_id, record_number
), defaults AS (
    SELECT file_id,
        max('') FILTER (column_name = 'paymentmethods') AS no_methods,
        max('') FILTER (column_name = 'countrywiseprice') AS no_prices
    FROM delivered_headers
    GROUP BY file_id
), parsed AS (
    SELECT *, read_time(starttime) AS starts, read_time(endtime) AS ends,
        read_entries(paymentmethods) AS methods, read_entries(countrywiseprice) AS prices
    FROM records JOIN defaults USING (file_id)
)
SELECT export_id, _id, title, description,
    if(starts IS NULL, NULL, least(greatest(starts, TIMESTAMP '1900-01-01'), TIMESTAMP '2100-01-01')) AS start_time,
    if(ends IS NULL, NULL, least(greatest(ends, TIMESTAMP '1900-01-01'), TIMESTAMP '2100-01-01')) AS end_time,
    livelink, recordinglink, read_flag(isactive) AS isactive, status, type, communities, access, currency, timezoneid,
    iscapacityset, maxquantityperpurchase, pricetype,
    read_number(suggestedamount) AS suggestedamount,
    read_number(minamount) AS minamount,
    coalesce(list_string_agg([m ->> 'value' FOR m IN methods]), no_methods) AS paymentmethod_values,
    coalesce(list_string_agg([m ->> 'label' FOR m IN methods]), no_methods) AS paymentmethod_labels,
    coalesce(list_string_agg([m ->> 'icon' FOR m IN methods]), no_methods) AS paymentmethod_icons,
    coalesce(list_string_agg([p ->> 'country' FOR p IN prices]), no_prices) AS countryprice_countries,
    coalesce(list_string_agg([p ->> 'currency' FOR p IN prices]), no_prices) AS countryprice_currencies,
    coalesce(list_string_agg(
        [p ->> 'localiseBasePrice' FOR p IN prices IF json_type(p, 'localiseBasePrice') = 'BOOLEAN']
    ), no_prices) AS countryprice_localiseflags
FROM parsed
