"""Operators that prepare text corpora for training language models.

Each works on the columns ``doc_id`` and ``text`` (others may be there too) and
returns a DataFrame.  ``corpus_pipeline.py`` beside the package chains five of
them into one job.
"""
