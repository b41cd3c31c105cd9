"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface and, below it, the job that
applies it to the tables of a corpus folder: language identification, source mixing,
near-duplicate search over embeddings and word shingles, sharding, repeated-passage removal,
compact token files, secret scanning, quality rules and sequence packing.
"""
