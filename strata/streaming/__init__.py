"""Structured Streaming forms of landing, merging and counting.

Each job reads a table as a file stream, keeps its progress in a checkpoint
under the job's folder, and runs with an available-now trigger: it processes
every file present, stops, and on the next start resumes where it stopped.
"""
