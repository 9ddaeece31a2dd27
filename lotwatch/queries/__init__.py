"""Entry points for every job and report, each taking a session and a directory of source tables or a store.

Source tables are read-only. A job that modifies tables runs against a scratch store in the shared
checkpoint directory, initialized from the source files without copying them.

Each group of queries has an independent reference implementation in DuckDB SQL; see ``sql``.
"""
