"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame of documents with an integer `doc_id` and a `text` column. Unless
documented otherwise, the following rules apply.

- Null text is treated as empty. Texts are processed in full; task memory scales with the longest
  text rather than the partition size.
- A null `doc_id` sorts last. Rows with the same ID but different text are separate documents,
  with a deterministic order derived from their text.
- Empty input produces an empty result with the usual schema.
- Extra columns may have any name. An output column overwrites an input column of the same name.

Nothing else in the library depends on this package.
"""
