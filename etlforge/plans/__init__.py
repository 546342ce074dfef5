"""Jobs as plans: checking, building and running jobs, and analysing specs."""
