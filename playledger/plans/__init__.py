"""Load plans: the jobs that populate the warehouse and keep it up to date."""
