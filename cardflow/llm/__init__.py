"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames with its parameters, and the job
that applies it to a whole table.  Nothing else in the library imports this
package.
"""
