WITH subscriptions AS (
    SELECT communityobjectid, learnerobjectid, list(DISTINCT month_start) AS months
    FROM paid_transactions
    WHERE purchasetype = 'SUBSCRIPTION'
        AND communityobjectid IS NOT NULL AND learnerobjectid IS NOT NULL AND paid_at IS NOT NULL
    GROUP BY ALL
), states AS (
    SELECT *, list_contains(months, month_start) AS is_in,
        list_contains(months, (month_start - INTERVAL 1 MONTH)::DATE) AS was_in
    FROM (
        SELECT *, unnest(list_distinct(months || [(m + INTERVAL 1 MONTH)::DATE FOR m IN months])) AS month_start
        FROM subscriptions
    )
)
SELECT communityobjectid, month_start, count(*) FILTER (is_in) AS subscribers,
    count(*) FILTER (month_start = list_min(months)) AS new_subscribers,
    count(*) FILTER (is_in AND was_in) AS retained,
    subscribers - new_subscribers - retained AS returned,
    count(*) FILTER (was_in AND NOT is_in) AS churned
FROM states
WHERE month_start <= (SELECT max(list_max(months)) FROM subscriptions)
GROUP BY communityobjectid, month_start
