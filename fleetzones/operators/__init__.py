"""DataFrame-to-DataFrame operators of the jobs."""
