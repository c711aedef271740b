"""Operators that turn a raw text corpus into training data for language models.

Most take a DataFrame of *documents*, with an integer `doc_id` and a string `text`, and follow these conventions:

- Texts are processed in full, regardless of length. Null text is treated as empty unless documented otherwise.
- Functions named `with_...` return one row per input row, including duplicate rows and rows with null ids. They
  preserve all input columns, except that an output column overwrites an input column of the same name.
- Empty input produces an empty result with the usual schema.
- Intermediate results are checkpointed to `spark.checkpoint.dir`, so losing an executor only reruns its tasks.

Nothing else in spendcast imports this package.
"""
