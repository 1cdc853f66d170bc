"""Operators that prepare text and embeddings for language model training. Nothing else in Sedge depends on them.

Reporting operators read only the specified columns. Operators that filter or transform documents preserve the
input columns. Additional columns can therefore have any name.
"""
