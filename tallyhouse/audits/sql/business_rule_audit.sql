-- Each rule with, for every row, its id and whether it breaks the rule.
WITH checks(table_name, rule, outcomes) AS (
    SELECT 'challenge', 'ends_after_start', list((_id, end_time < start_time)) FROM stage_challenges
    UNION ALL
    SELECT 'challenge', 'minimum_within_list_price', list((_id, minamount > amount)) FROM stage_challenges
    UNION ALL
    SELECT 'challenge_participants', 'completed_after_joining', list((_id, completed_date < joined_date))
    FROM stage_challenge_participants
    UNION ALL
    SELECT 'challenge_participants', 'not_both_completed_and_removed',
        list((_id, completed_date IS NOT NULL AND kicked_out_date IS NOT NULL))
    FROM stage_challenge_participants
    UNION ALL
    SELECT 'challenge_participants', 'total_includes_checkpoint_points', list((_id, totalpoints < completionpoint))
    FROM stage_challenge_participants
    UNION ALL
    SELECT 'community_events', 'ends_after_start', list((_id, read_time(endtime) < read_time(starttime)))
    FROM community_events
    UNION ALL
    SELECT 'event_attendees', 'has_tickets', list((_id, quantity < 1)) FROM stage_event_attendees
    UNION ALL
    SELECT 'raw_transaction', 'time_is_no_placeholder', list((_id, year(transactioncreatedat) <= 1970))
    FROM stage_transactions
    UNION ALL
    SELECT 'raw_transaction', 'recorded_after_it_happened', list((_id, createdat < transactioncreatedat))
    FROM stage_transactions
    UNION ALL
    SELECT 'raw_transaction', 'failure_settles_nothing', list((_id, amount_paid <> 0))
    FROM stage_transactions WHERE status = 'Failed'
    UNION ALL
    SELECT 'raw_transaction', 'charge_is_not_negative', list((_id, amount_paid < 0))
    FROM stage_transactions WHERE transactiontype = 'CHARGE'
    UNION ALL
    SELECT 'raw_transaction', 'refund_is_not_positive', list((_id, amount_paid > 0))
    FROM stage_transactions WHERE transactiontype = 'REFUND'
)
SELECT table_name, rule, count(outcome[2]) AS checked_rows, count(*) FILTER (outcome[2]) AS broken_rows,
    min(outcome[1]) FILTER (outcome[2]) AS example_id
FROM (SELECT table_name, rule, unnest(coalesce(outcomes, [NULL])) AS outcome FROM checks)
GROUP BY ALL
