-- Merging an entry into an empty object leaves out its null fields.
SELECT product_type, product_id, len(prices)::INTEGER AS entry_count,
    to_json([json_merge_patch('{}', to_json(price)) FOR price IN prices])::VARCHAR AS prices_json
FROM country_price_lists
