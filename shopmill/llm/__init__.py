"""Operators that turn a text corpus into training data for language models.

=====================  ======================================================================
``url_filter``         host and path allowlists and blocklists, using a Bloom filter cascade
``quality_rules``      threshold rules on text statistics, evaluated in a single projection
``quality_model``      a classifier that compares compressed sizes under two dictionaries
``language``           language identification with hyperdimensional n-gram profiles
``near_duplicates``    near-duplicate clustering using banded SetSketch registers
``repeats``            repeated substring detection using the Burrows-Wheeler transform
``decontamination``    test set overlap detection using a broadcast set of n-grams
``packing``            fixed-length token sequence packing using best-fit decreasing
``chat``               rendering of conversations with typed parts to text and a loss mask
``token_totals``       token counts maintained incrementally from signed deltas
=====================  ======================================================================

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, an operator preserves all input rows and columns and appends its output columns,
replacing any input column with the same name. Empty input produces empty output. Documents are
always loaded in full, so a task needs memory for a small multiple of its longest document.
"""
