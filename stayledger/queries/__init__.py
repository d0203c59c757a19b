"""Jobs and reports exposed as functions that take a SparkSession and a directory of input tables.

See `dataset` for the directory layout. Queries write any output tables to a scratch store, so they
are independent of each other. Where a query has a plain SQL equivalent, it is stored in `sql/`
under the same name.
"""
