"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

A job reads the named tables under ``data_dir`` and composes the operators;
jobs with side effects (loads, snapshots, reports) write under a fresh folder
in the cluster's shared folder and return what they wrote.
"""
