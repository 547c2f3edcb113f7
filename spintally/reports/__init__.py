"""Reports in addition to the three daily reports.

Each module first defines source-independent DataFrame transformations, followed by the query entry points
that apply them to a data directory.
"""
