"""Preparing text corpora for language-model training.

Every operator takes DataFrames and returns a DataFrame.  Text work runs in
Arrow batches on the executors; what must be known about the whole corpus
(counts, repeats, links) is shuffled by key, never gathered in one place.
"""
