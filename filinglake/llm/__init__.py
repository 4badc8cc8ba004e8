"""Text corpus preprocessing for language model training.

The rest of the library does not depend on this package. See this package's `README.md` for an
overview. `queries.py` applies each operator to the tables in a data directory.
"""
