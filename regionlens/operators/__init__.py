"""DataFrame -> DataFrame operators of the coverage workload."""
