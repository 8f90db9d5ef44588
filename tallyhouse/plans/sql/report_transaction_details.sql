SELECT * FROM enriched_transactions LEFT JOIN learner_revenue_summary USING (learnerobjectid)
