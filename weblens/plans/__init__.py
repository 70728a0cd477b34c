"""Reports and analyses composed from the operators.

Every function here takes DataFrames of raw lines (``lines``: log_file,
byte_offset, line; ``lookup``: list_file, line) and returns a lazy DataFrame,
so the whole chain from raw text to result is one Catalyst plan.
"""
