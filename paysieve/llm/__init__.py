"""Text corpus preparation for language model training: filtering, scanning, deduplication and mixing.

The operators share these conventions:

- They read only the columns listed in their docstring, usually `doc_id` and `text`. Other columns never affect the
  result, regardless of their names.
- A document is identified by its id and text. Rows that match on both are duplicates. Null is a valid id.
- Intermediate tables are written to `spark.checkpoint.dir`, so losing an executor only reruns its in-flight tasks.
"""
