"""Continuous jobs on Structured Streaming.

Every job keeps its progress in a checkpoint folder, so it can be stopped and
restarted any number of times without losing or repeating input.  Outputs that
are updated in place are written per micro-batch into ``batch_id=N`` folders
(an overwrite of the same folder when a batch is replayed, hence idempotent)
and resolved on read: the latest batch that wrote a key wins.
"""
