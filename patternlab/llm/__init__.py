"""Preparing text and vectors as training data for language models.

Each module holds one operator over DataFrames; ``jobs`` applies them to a
folder of tables. Python code runs in Arrow batches inside Spark tasks, on
slices of bounded text size, so a task's memory does not follow the batch size.
"""
