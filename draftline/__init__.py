"""Spark analytics for head-to-head fantasy football draft leagues.

The package turns landed feed documents (squads, live scores, player lists,
calendars and league registrations) into a gameweek-partitioned store and
computes standings, monthly tables and leaderboards for any number of leagues
at once, using DataFrame and SQL operations that Spark plans and distributes.

Layout:

* ``sources``   - readers of landed feeds and the store's readers and writers
* ``functions`` - column expressions shared by the operators
* ``operators`` - DataFrame-to-DataFrame transformations
* ``plans``     - jobs that read a landing folder and return a result
* ``streaming`` - Structured Streaming versions of the ingest and standings jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
