"""DataFrame plans of the shop's reports and maintenance jobs, and the runnable jobs."""
