"""End-to-end runs of every job and report on a snapshot: a directory with one Parquet table per topic or keyed table.

A plan takes a SparkSession and the snapshot path. It runs the production code, with scratch directories standing in
for topics, tables and buckets, and returns the output. The snapshot is never modified.
Use plans to test a release against real data, or to run ad hoc analyses without deploying anything.
"""
