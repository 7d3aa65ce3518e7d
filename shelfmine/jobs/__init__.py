"""End-to-end jobs that read a study's input tables and write its result tables.

Each job validates its inputs, writes a new run under ``output_dir`` and returns its main table. A run
becomes visible to `shelfmine.sources.results.get_latest_run` only after all its tables are written, so an
interrupted job can safely be rerun.
"""
