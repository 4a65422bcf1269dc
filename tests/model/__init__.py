"""Brute-force, row-at-a-time reference implementations that share no code with the library.

Each function named after a job takes the input tables as lists of dicts and returns the expected
rows as tuples, in the job's column order.
"""
