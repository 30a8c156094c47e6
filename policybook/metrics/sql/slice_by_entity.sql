WITH of_policies AS (
    SELECT entity, entity_id, count(policy_id) AS policy_count,
           if(bool_or(is_active_policy), count(policy_id) FILTER (is_active_policy), NULL)
               AS active_policies,
           sum(annual_premium_amount)::DECIMAL(28, 2) AS total_annual_premium,
           sum(total_settlement_paid)::DECIMAL(28, 2) AS total_settlement_amount
    FROM (SELECT *, unnest(['customer', 'policy']) AS entity,
                 unnest([customer_id, policy_id]) AS entity_id
          FROM ${fct_policy_summary})
    GROUP BY entity, entity_id
), of_claims AS (
    SELECT entity, entity_id, count(claim_id) AS claim_count,
           sum(is_settled_claim::INTEGER)::BIGINT AS settled_claims,
           avg(days_to_settlement) FILTER (is_settled_claim) AS average_time_to_claim_settlement
    FROM (SELECT *, unnest(['customer', 'policy', 'claim']) AS entity,
                 unnest([customer_id, policy_id, claim_id]) AS entity_id
          FROM ${fct_claims})
    GROUP BY entity, entity_id
)
SELECT coalesce(p.entity, c.entity) AS entity, coalesce(p.entity_id, c.entity_id) AS entity_id,
       policy_count, active_policies, claim_count, settled_claims, total_annual_premium,
       total_settlement_amount, average_time_to_claim_settlement,
       total_settlement_amount / nullif(total_annual_premium, 0) AS loss_ratio
FROM of_policies AS p
FULL JOIN of_claims AS c ON p.entity = c.entity AND p.entity_id IS NOT DISTINCT FROM c.entity_id
