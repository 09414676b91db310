"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenisation.

Document operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Other columns may have any name:
they are either ignored or passed through, unless the operator adds an output column with the same name.
"""
