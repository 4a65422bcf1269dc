"""Source-independent DataFrame transformations.

Most are lazy. Those that iterate or choose a plan based on input size trigger Spark jobs when
called, and may write intermediate tables to the shared scratch folder.
"""
