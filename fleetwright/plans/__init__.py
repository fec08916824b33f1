"""Jobs and reports, grouped by subject.

Each is a function that takes a Spark session and a workspace (or snapshot directory) and returns a DataFrame.
Reports are read-only. Jobs also write data and return a summary of what they did.
"""
