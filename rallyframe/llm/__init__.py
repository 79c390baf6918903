"""Text corpus preprocessing for LLM training. The rest of the library does not depend on this.

The text operators take a DataFrame of documents with ``doc_id`` (bigint) and ``text`` columns.
Unless an operator documents otherwise:

* null text is treated as empty, and texts are never truncated;
* each row is a separate document, even if it is a duplicate or its ``doc_id`` is null or not
  unique;
* other columns pass through unchanged, unless an output column of the same name overwrites them;
* empty input produces an empty result with the usual schema.
"""
