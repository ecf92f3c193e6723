"""Structured Streaming jobs: the incremental ledger and running statistics.

All of them read files as they arrive, keep their progress in a checkpoint
folder, and can be stopped and restarted at any point without losing or
repeating a line.
"""
