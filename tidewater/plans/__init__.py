"""End-to-end jobs over the stored tables.

Every job takes a ``SparkSession`` and the folder holding the tables and returns
a DataFrame. Jobs that maintain tables also write them, through
:class:`tidewater.sinks.TableStore`, under the session's shared folder.
"""
