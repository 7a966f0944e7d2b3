"""Preparing text, pages and embeddings for training language models.

Each module holds one operation as a function of DataFrames: tokenising
(``bpe``), URL rules (``url_filter``), language-model scores
(``subword_lm``), main text of web pages (``page_text``), near-duplicate
documents (``near_text``) and vectors (``near_vectors``), quality and toxicity
scores (``quality_model``, ``toxicity``), host-level quality rules
(``host_rules``), packing into training sequences (``packing``), proofs of a
dataset's content (``merkle``), removal of repeated text (``repeated_text``)
and ranked search (``term_search``).
``queries`` runs each over the tables of a folder.

The functions that Spark runs in Python import this package, so executors
need it on their path, for example through ``--py-files``.
"""
