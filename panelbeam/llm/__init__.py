"""Operators that turn a raw text corpus into training data for language models.

Each module holds one operator on DataFrames; ``jobs`` holds ready-to-run jobs
over a folder of tables. Tasks hand files and stage results to each other only
through the shared folder named by ``spark.checkpoint.dir``.
"""
