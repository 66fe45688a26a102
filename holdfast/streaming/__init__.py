"""Structured Streaming jobs.

Each job processes the data that has arrived since its last run and then stops. Rerun it with the same ``output_dir``
to resume: checkpoints and state are stored there, so no rows are lost or duplicated.
"""
