"""Text preprocessing for language model training: filtering, deduplication, tokenization, packing and search.

A *corpus* is a DataFrame with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

- null text is treated as empty, and text is never truncated;
- ``doc_id`` may be null or duplicated, and each row is treated as a separate document;
- extra columns are ignored or passed through, and are overwritten if they share a name with an output column;
- an empty corpus produces an empty result with the usual schema.
"""
