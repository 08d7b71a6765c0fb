"""Text corpus preprocessing for language model training.

Documents are rows with an integer ``doc_id`` and a string ``text``. Operators ignore all other
columns, regardless of name, and filters pass them through unchanged. Each text is processed
whole, so task memory scales with the longest single text, never with the size of a group of rows.

========================  ==========================================================================
``language``              Language identification by nearest centroid, with rejection
``quality``               Quality scores learned from the votes of ``heuristics``
``toxicity``              Toxicity scores from a ``convolution`` network, calibrated by language
``urls``                  URL rules and host reputation
``near_duplicates``       Near-duplicate clustering, with candidates from a MinHash ``forest``
``decontamination``       Detection of benchmark items that leaked into documents
``bpe``                   Byte-level BPE encoding and decoding
``token_files``           Binary files of ``varint``-encoded token ids
``search``                Exact top-k inner-product search
``chat``                  Chat templates over typed content parts
``queries``               Queries that apply these operators to the tables in a data directory
========================  ==========================================================================
"""
