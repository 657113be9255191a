"""Preparing a text corpus for language-model training.

Every operator takes DataFrames and returns a DataFrame; text is read whole,
and work on it happens in Arrow batches inside Spark tasks.
"""
