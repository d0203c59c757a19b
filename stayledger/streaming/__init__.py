"""Structured Streaming jobs that incrementally update tables as rows arrive.

Each job returns its running query. By default it processes the available data and stops; with an
`interval` such as "1 minute" it keeps running. When restarted on the same store, it resumes from
its checkpoint. No job uses a watermark, because late reviews and scrapes must never be dropped.
"""
