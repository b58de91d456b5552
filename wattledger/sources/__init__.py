"""Readers for tables, drop folders, workbooks, email, CSV, the price service and databases.

File and message readers do not raise on invalid input. They emit a single row for each invalid file
or message, with the error in ``reason``. All other rows have a null ``reason``.
"""
