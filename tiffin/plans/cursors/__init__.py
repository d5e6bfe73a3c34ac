"""Load cursor jobs: incremental reads, batch selection and backlog planning."""
