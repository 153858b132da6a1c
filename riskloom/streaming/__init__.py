"""Structured Streaming jobs that apply the batch operators to incoming transactions.

Each job takes streaming DataFrames and a directory, and returns writers that are ready to start. The directory holds
the job's tables and checkpoint, so restarting with the same directory resumes the job without double counting.
"""
