"""Batch jobs. Each job is a pure function of DataFrames; ``run_*`` wrappers
read the raw tables from a data folder and call it."""
