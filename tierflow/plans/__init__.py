"""Jobs and reports, organized by domain.

In each package, `queries` and `replays` run them against an archive directory, and `sql/` defines their expected
results in DuckDB SQL.
"""
