"""Structured Streaming jobs that read invoice lines from the landing folder.

Lines arrive weeks late and duplicates may be arbitrarily far apart, so no job sets a watermark:
the final tables match the batch results for any arrival order. Checkpoints are stored in
``<output>/progress``, and restarting a job with the same output resumes it.
"""
