"""Operators that prepare text for training language models: filtering, deduplication,
decontamination, mixing and sharding of document tables.

Every module holds one operator with its own interface; ``queries`` applies each of them to
the tables of a folder.  Tables need the columns an operator names and may have any others.
"""
