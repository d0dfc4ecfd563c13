"""Operators that prepare text and vectors for training language models.

Each module holds one operator with its own interface, and a job with the
signature ``(spark, source_dir)`` that applies it to a whole table:

* ``pieces`` - SentencePiece encoding and decoding
* ``divergence`` - quality rules against language references
* ``idfiles`` - entropy-coded token-id files
* ``linededup`` - reversible removal of repeated lines
* ``topk`` - exact nearest vectors by inner product
* ``licences`` - licence statements in text
* ``packing`` - fixed-length training sequences
* ``personal`` - personal data in text
* ``domainscore`` - language-model scores against a target domain
* ``simhash`` - near-duplicate documents
* ``phrases`` - phrases whose words belong together
* ``forest`` - approximate nearest vectors by cosine
* ``whitening`` - vectors turned to uncorrelated components

Vocabulary files are read from the folder that ``TOKENIZER_DIR`` names, unless a
path is given; every executor needs them at the same path.
"""
