"""Text corpus preprocessing for language model training.

Each operator reads only its documented columns. Added columns overwrite input columns with the
same names. See `haulcast.llm.queries` for a usage example of each operator.
"""
