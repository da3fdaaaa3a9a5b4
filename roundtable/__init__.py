"""Spark jobs for round-based group games: daily challenges, streaks, scoring and table upkeep.

The package is organised as

* ``sources``   -- declared table schemas, strict readers and snapshot writers;
* ``functions`` -- column expressions shared by the jobs (UTC days, seeded draws, usernames);
* ``operators`` -- DataFrame-to-DataFrame operators that work on every group at once;
* ``plans``     -- end-to-end jobs that read a folder of tables, run operators and write results;
* ``streaming`` -- Structured Streaming versions of the ingestion, profile and progress jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
