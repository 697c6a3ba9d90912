"""tabwright: table maintenance and change history on Spark.

The package turns the classic relational maintenance chores (keyed DML,
generated keys, constraint checks, cascading deletes, audit logs,
point-in-time restore, change reports and schema migration plans) into
DataFrame jobs that scale with the data instead of running row by row
inside one database session.

Layout:

* ``sources``   declared schemas, table reads and versioned table writes
* ``functions`` column expressions (strict parsing, payload text, money)
* ``operators`` reusable DataFrame operators (keys, integrity, mutations,
  ordered sequences, graph walks, change history)
* ``plans``     the jobs themselves, one function per job
* ``streaming`` Structured Streaming forms of the continuous jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
