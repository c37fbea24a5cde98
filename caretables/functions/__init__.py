"""Column expressions that parse JSON, timestamps and text without failing the job on malformed input.

The parsers take the name of a string column. They are written in SQL because every plan has dozens of them,
and sending Spark one SQL string is much faster than building the same expression through Column API calls.
"""
