"""Reports over the order, sales, log and job-specification tables."""
