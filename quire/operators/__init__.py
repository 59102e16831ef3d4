"""DataFrame-to-DataFrame operators of the four jobs and their reports."""
