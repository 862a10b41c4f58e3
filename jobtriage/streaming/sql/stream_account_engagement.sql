SELECT * EXCLUDE (fe_days_since_last_action) FROM account_engagement
