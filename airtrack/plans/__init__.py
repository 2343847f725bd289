"""The jobs: each function takes (spark, tables_dir) and returns a lazy DataFrame.

``staging`` turns the newest delivery into the typed, attributed staging rows;
``master`` unifies them with the legacy agency's history; ``reports`` and
``outcomes`` compute the weekly and monthly grids; ``checks`` holds the
delivery checks; ``runs`` ties them into the publishing jobs.
"""
