"""Structured Streaming jobs that keep warehouse tables up to date as Parquet files land in a directory.

No job uses a watermark, so late data is never dropped. Each job processes the available files and returns; restarted
with the same ``target``, it resumes from its checkpoint. With ``poll_seconds`` it keeps running instead.
"""
