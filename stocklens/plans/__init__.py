"""Batch jobs, grouped by business domain.

Each job is a function that takes a Spark session and a source (a directory of input tables or an
`Extract`) and returns a DataFrame. Jobs that write a table take its directory as `target`, which
defaults to a new directory under the cluster's shared checkpoint directory.

Unless a job documents otherwise, codes are matched exactly, rows are not deduplicated, null
quantities are treated as 0 and sums are exact until they are cast to double for output.
"""
