-- A full rebuild, with the updated policies and claims standing in for the raw ones.
WITH new_policies AS ${updated_policies}, new_claims AS ${claims_upsert}
FROM (WITH raw_policies AS (FROM new_policies), raw_claims AS (FROM new_claims)
      FROM ${fct_policy_summary})
