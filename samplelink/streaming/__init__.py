"""Structured Streaming jobs that update tables incrementally as data arrives.

Each job processes the source files added since its last run with the same ``output_dir``, then
stops and returns its output table. Results are unaffected by micro-batch size or by a restart
mid-batch. No watermark is set: captures and sheets can be entered months late, and late data must
not be dropped.
"""
