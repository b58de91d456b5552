"""Operators that prepare text corpora for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. An operator either adds columns to its
input, replacing any of the same name, or returns a DataFrame with its own schema. Other input
columns never affect the result, regardless of their names. Nothing else in the library imports this
package.
"""
