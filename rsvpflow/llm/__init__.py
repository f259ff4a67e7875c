"""Operators that prepare web text for training language models.

Each module holds one operator over a table of documents or pages; ``queries``
applies them to the tables of a folder with their production parameters.
"""
