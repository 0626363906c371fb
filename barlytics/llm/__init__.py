"""Text-corpus operators: scoring, filtering, deduplicating, mixing and encoding documents.

Each module holds one operator with its own interface; ``queries`` applies
them to the tables of a folder.
"""
