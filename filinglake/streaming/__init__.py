"""Streaming jobs that update tables incrementally as files arrive.

By default, each job processes the available files and then returns. If `every` is set to a trigger
interval such as "1 minute", the job returns a running query that keeps polling for new files.

The checkpoint records which batch each file belongs to, and a batch replayed after a crash
overwrites its own output, so restarts neither lose nor duplicate rows. Source files are retained.
Read the tables with `refresh_and_read_table`, since a session caches their file listings.

No stream uses a watermark, because a correction can arrive years after the original filing.
"""
