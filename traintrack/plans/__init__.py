"""Runnable jobs: each takes a session and the folder of source tables and returns a DataFrame.

Jobs compose the operators, write what the job is meant to leave behind
(extract folders, logs, rejects, target snapshots) under a fresh run folder in
the session's checkpoint folder, and return the result read back from storage.
"""
