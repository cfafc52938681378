"""Streaming jobs, each with an entry point that replays a stored table as a stream.

A replay stores its target, checkpoint and staged input files in one subdirectory of `output_dir`.
Rerunning with the same `output_dir` resumes with the rows that have arrived since the last run.
"""
