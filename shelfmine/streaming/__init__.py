"""Streaming jobs that incrementally update stored tables as lines and files arrive.

Late data is never dropped, so there are no watermarks, and results are independent of arrival order and
micro-batch boundaries. A job restarted with the same ``output_dir`` resumes from its checkpoint without
data loss or duplicates.
"""
