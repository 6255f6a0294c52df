"""Preparing text corpora for language-model training, as Spark jobs.

One module per operation: language identification, near-duplicate and repeated
passage removal, personal data, source mixing, packing, token files, vector
search and conversation threading. Each takes DataFrames and returns DataFrames;
``queries`` applies them to the tables of a folder.
"""
