"""Named queries: each function takes a session and the folder holding the landed tables.

Every query reads whole tables (or DataFrames Spark derives from them) and returns a lazy
DataFrame; parameters default to the values of the scheduled jobs.
"""
