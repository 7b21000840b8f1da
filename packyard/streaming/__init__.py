"""Streaming queries that keep tables current between refreshes, from files landing in a directory.

Scanners and clerks can book rows weeks late and none may be dropped, so no stream uses a watermark.
Each stream stores its checkpoint inside its target and resumes from it when restarted on the same
target. The final result does not depend on the order or batching of the rows.
"""
