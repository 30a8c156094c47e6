SELECT * FROM raw_policies
