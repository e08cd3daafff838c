"""Streaming jobs that incrementally update tables as files arrive in the feeds of a source folder.

A job processes all files that have arrived since its last run and returns the output table. With
`interval`, such as ``"1 minute"``, it keeps polling the feed until its query is stopped. `target`
holds both the table and the stream's checkpoint, so a job given the same target resumes where it
left off. Late rows are never dropped, and the result does not depend on arrival order, batch sizes
or restarts.
"""
