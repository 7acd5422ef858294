"""Training-text operators: deduplication, filtering, privacy, mixing, token counting and packing.

Every operator takes DataFrames and returns DataFrames; ``jobs`` binds them to the tables of
a landing folder.
"""
