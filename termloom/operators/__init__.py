"""DataFrame transformations that compute statistics shared by many jobs.

A ``lines`` parameter is a DataFrame with a string column ``line``; all rows count, including duplicates.
A ``docs`` parameter has the columns ``doc_id`` and ``text``. Each row is a *record*, and records with
the same id form one *document*. Docstrings list output columns in brackets, where ``*`` stands for
the remaining input columns.

Operators that need a side table of known size compute it eagerly. The rest of the result is evaluated lazily.
"""
