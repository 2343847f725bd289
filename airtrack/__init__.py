"""airtrack: Spark jobs that check, unify and report TV-advertising airing logs.

The package turns delivered airing files and their attribution lift into one
master airing table, and sets TV spend against web outcomes in weekly and
monthly grids.  Every job is a lazy DataFrame plan; the only values brought
to the Spark driver are single-row verdicts and the names of delivery files.
"""

__version__ = "0.1.0"
