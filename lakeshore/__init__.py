"""lakeshore: warehouse and analytics jobs written as Spark DataFrame operators.

The package is organised by what a data team touches:

* ``functions``  column expressions (cleaning text, parsing dates, JSON paths, money)
* ``operators``  DataFrame -> DataFrame building blocks (filters, joins, aggregates,
  windows, arrays, data-quality checks, warehouse maintenance)
* ``sources``    readers and writers (raw tables, CSV/JSON files, JDBC, external
  tables, dated exports, clustered layouts, the warehouse directory)
* ``plans``      end-to-end jobs composed from the above, one function per job
* ``streaming``  Structured Streaming versions of the recurring loads
"""

from lakeshore.session import get_session, scratch_root

__all__ = ["get_session", "scratch_root"]
