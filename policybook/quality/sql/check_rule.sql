WITH policies AS ${fct_policies}, claims AS ${fct_claims}
SELECT *
FROM (
    SELECT 'fct_policies', 'coverage_amount', policy_id, coverage_amount FROM policies
    UNION ALL
    SELECT 'fct_policies', 'annual_premium_amount', policy_id, annual_premium_amount FROM policies
    UNION ALL SELECT 'fct_claims', 'claim_amount', claim_id, claim_amount FROM claims
    UNION ALL SELECT 'fct_claims', 'settlement_amount', claim_id, settlement_amount FROM claims
) AS amounts(table_name, column_name, row_id, amount)
WHERE amount < 0
