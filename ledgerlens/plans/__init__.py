"""Multi-step jobs: loads, exports and report builds that write their results.

Jobs that ship an independent SQL statement of their result keep it as a
``<job>.sql`` file beside this module (DuckDB, tables as views).
"""
