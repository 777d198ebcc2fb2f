"""Operators that turn a corpus of documents into training data.

Every operator takes a DataFrame and returns one, keeps its working tables in
the cluster's shared checkpoint folder, and treats whole texts and whole
tables: nothing is sampled, capped or cut short unless an argument says so.
"""
