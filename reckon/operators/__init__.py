"""Pure ``DataFrame -> DataFrame`` building blocks of the reconciliation jobs.

Nothing here reads or writes storage: inputs come in as DataFrames and results go
out as lazy DataFrames, so Catalyst can prune columns, push filters into the
scans and fuse the steps of a job into one plan.
"""
