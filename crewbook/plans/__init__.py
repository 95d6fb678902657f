"""HR jobs and reports, one package per domain.

In each package, `queries` holds entry points that take a session and a data directory; those that
publish tables also take an output directory, which defaults to a scratch directory. The other modules
hold the DataFrame transformations, and `sql/` holds reference SQL implementations for the tests.
"""
