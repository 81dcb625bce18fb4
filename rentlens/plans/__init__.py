"""End-to-end query plans: each reads the base tables from a folder and
returns a DataFrame.  Reference SQL (DuckDB dialect) for a plan, where one
states its result, sits beside it as a module constant named ``*_SQL``.
"""
