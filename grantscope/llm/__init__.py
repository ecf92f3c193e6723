"""Preparing text for training language models.

One module per operator; each takes DataFrames and returns a DataFrame.
``queries`` applies them to a folder of tables.
"""
