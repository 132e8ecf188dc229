"""Structured Streaming jobs: running word counts, feature supports over
arriving transaction lines and corpus cleaning of arriving article records.

Every job reads a landing folder as a file stream, keeps its progress in a
checkpoint folder and writes each micro-batch's output, or the totals as they are
after it, to a folder of the batch's own in overwrite mode.  A batch replayed after
a restart so replaces its own output: nothing is counted twice or lost.
"""
