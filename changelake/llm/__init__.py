"""Preparing text corpora for training language models.

Each module holds one operator as a function over DataFrames; ``jobs`` applies
them to the tables of a jobs folder.  Words are runs of characters other than
ASCII white space (space, tab, newline, vertical tab, form feed, carriage
return); spans count code points, with an exclusive end.
"""
