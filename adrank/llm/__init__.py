"""Operators that prepare text, web captures and embeddings for model training.

Each module holds one operator with a DataFrame interface; ``jobs`` applies
them to whole tables of a folder. Nothing else in the package imports this one.
"""
