"""Incremental versions of the batch loads, built on Structured Streaming.

Each job processes the data that has landed since its last run and then exits, so it can run on any
schedule. Progress is checkpointed under ``output_dir``, so interrupting or rerunning a job neither
loses nor duplicates rows. No job uses a watermark, as the feeds can revise old records at any time.
"""
