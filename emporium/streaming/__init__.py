"""Structured Streaming jobs: escrow state, order intake, catalog uploads and
login-failure alerts, each resumable from its checkpoint.

Sinks use ``foreachBatch`` and write each micro-batch to a folder named after
its epoch id, overwriting that folder when an epoch is replayed after a
failure; together with the checkpointed source offsets this makes every
output exactly-once.
"""
