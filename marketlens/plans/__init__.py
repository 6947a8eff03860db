"""Query plans over a folder of input tables.

Each function takes (spark, tables_dir) plus keyword parameters with the
defaults of the scheduled reports, reads the tables it needs and returns a
DataFrame. Jobs that write (appends, CSV, JDBC, streams) write under the
session's work folder and return what they wrote, read back.
"""
