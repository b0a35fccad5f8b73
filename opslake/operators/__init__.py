"""DataFrame -> DataFrame operators for each job family."""
