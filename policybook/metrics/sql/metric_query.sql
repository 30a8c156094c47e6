WITH policy_slices AS (
    FROM (SELECT *, COLUMNS(['policy_type', 'policy_status', 'is_active_policy',
                             'policy_start_date', 'state_code', 'customer_segment',
                             'age_band'])::VARCHAR AS "policy__\0"
          FROM ${fct_policy_summary})
    UNPIVOT INCLUDE NULLS (dimension_value FOR dimension IN (COLUMNS('^policy__')))
), claims AS ${fct_claims},
claim_slices AS (
    FROM (SELECT *, COLUMNS(['claim_category', 'claim_status', 'is_settled_claim', 'claim_date',
                             'settlement_date'])::VARCHAR AS "claim__\0"
          FROM claims)
    UNPIVOT INCLUDE NULLS (dimension_value FOR dimension IN (COLUMNS('^claim__')))
    UNION ALL BY NAME
    SELECT asked.*, dimension_value
    FROM (SELECT *, 'policy__' || unnest(['policy_type', 'policy_status', 'is_active_policy',
                                          'policy_start_date', 'state_code', 'customer_segment',
                                          'age_band']) AS dimension
          FROM claims) AS asked
    LEFT JOIN policy_slices USING (policy_id, dimension)
)
SELECT metric, dimension, dimension_value, metric_value::DOUBLE AS metric_value
FROM (
    SELECT dimension, dimension_value, 'policy_count' AS metric,
           count(policy_id)::DOUBLE AS metric_value
    FROM policy_slices GROUP BY ALL
    UNION ALL SELECT dimension, dimension_value, 'active_policies', count(policy_id)
              FROM policy_slices WHERE is_active_policy GROUP BY ALL
    UNION ALL SELECT dimension, dimension_value, 'total_annual_premium', sum(annual_premium_amount)
              FROM policy_slices GROUP BY ALL
    UNION ALL SELECT dimension, dimension_value, 'total_settlement_amount',
                     sum(total_settlement_paid)
              FROM policy_slices GROUP BY ALL
    UNION ALL SELECT dimension, dimension_value, 'loss_ratio',
                     sum(total_settlement_paid) / nullif(sum(annual_premium_amount), 0)
              FROM policy_slices GROUP BY ALL
    UNION ALL SELECT dimension, dimension_value, 'claim_count', count(claim_id)
              FROM claim_slices GROUP BY ALL
    UNION ALL SELECT dimension, dimension_value, 'settled_claims', sum(is_settled_claim::INTEGER)
              FROM claim_slices GROUP BY ALL
    UNION ALL SELECT dimension, dimension_value, 'average_time_to_claim_settlement',
                     avg(days_to_settlement)
              FROM claim_slices WHERE is_settled_claim GROUP BY ALL
)
