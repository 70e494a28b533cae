"""Structured Streaming versions of the transaction jobs.

Each job reads the log as a stream, processes every micro-batch with
``foreachBatch`` and commits its output once per batch id (in new files, with
a commit marker), so a batch replayed after a restart adds nothing and an
attempt that died half-way is never read. Progress lives in the checkpoint
folder; stopping and restarting from it neither loses nor double-counts rows.
"""
