SELECT *, 'Create Quote' AS prompt FROM ghost_leads WHERE age_days >= 30
