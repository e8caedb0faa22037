"""Operators that prepare text corpora for training language models.

Every module holds one operator as DataFrame -> DataFrame functions with their
own parameters; ``queries`` applies each to the tables of a data folder.
"""
