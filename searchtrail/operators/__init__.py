"""DataFrame transformations from nested sessions to the search report, for `DataFrame.transform`.

Transformations that explode a session preserve its other columns, including any the caller added.
"""
