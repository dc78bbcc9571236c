"""Text preprocessing operators for language model training. Nothing else in the library depends on them.

A *document* is a row with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

- null text is treated as empty, and text is never truncated;
- a null ``doc_id`` sorts last, and IDs need not be unique;
- empty input produces an empty result with the usual schema;
- extra columns do not affect an operator: it either drops them or passes them through, overwriting only
  those whose names collide with its output columns.
"""
