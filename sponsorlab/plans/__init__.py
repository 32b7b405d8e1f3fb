"""Whole jobs over a folder of listing-ad tables.

Each public job takes (spark, root), where root is the folder holding the
tables, and returns a lazy DataFrame. Some jobs also write tables under the
session's checkpoint folder (ledgers, models, reports) as part of their work.
A job's SQL statement of the same result, where one exists, sits beside it as
``<job>.sql`` and is used by the tests as an independent check.
"""
