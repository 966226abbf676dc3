"""Structured Streaming jobs that incrementally update stored tables as files land.

Each module builds an unstarted stream writer. Pass it to :func:`sink.run_available_now` to process
all available files, or set your own trigger to keep it running. Each stream requires a dedicated
store.
"""
