"""lendlake: lending and inventory analytics on Spark.

Subpackages:

* ``sources``   table schemas, the lazy loader and copy-on-write writers;
* ``functions`` shared column expressions and distributed key / running-sum helpers;
* ``operators`` the queries and jobs as DataFrame functions (with reference SQL in ``operators.sql``);
* ``streaming`` Structured Streaming forms of the change-driven jobs;
* ``plans``     every query with standard parameters, and the job runs that write.
"""
