"""What the jobs need from the cluster: a session, size limits, shared storage and parallelism."""
