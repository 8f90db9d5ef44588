SELECT product_type, product_id, entry_number::INTEGER AS entry_number, price.country, price.currency,
    price.localiseBasePrice AS localise_base_price
FROM (SELECT *, unnest(prices) AS price, generate_subscripts(prices, 1) AS entry_number FROM country_price_lists)
