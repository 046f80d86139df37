"""Query plans: pure DataFrame-to-DataFrame functions over the inputs.

Beside each plan, a ``*_SQL`` constant states the same result in plain SQL
over the input tables (registered as views under their names); the tests
run that SQL on DuckDB and compare.
"""
