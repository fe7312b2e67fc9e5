"""Text preprocessing for language model training: filtering, deduplication, tokenization, packing.

Text operators read the ``doc_id`` and ``text`` columns. Reporting operators ignore all other
columns, while operators that filter or transform documents pass them through regardless of name.
Empty input always produces empty output. The rest of the library does not depend on this
package.
"""
