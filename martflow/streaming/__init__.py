"""Continuous forms of the warehouse jobs.

Every job is a streaming query with a checkpoint: stopped and restarted, it
resumes from the checkpoint without loss or repeats.  Topics are folders
written by the exactly-once file sink; ``foreachBatch`` writers name their
output after the batch id, so a replayed batch overwrites instead of adding.
"""
