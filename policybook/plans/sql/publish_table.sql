SELECT * FROM ${fct_policies}
