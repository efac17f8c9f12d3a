"""Text corpus preparation for language-model training: filter, deduplicate, mix and pack.

There are two kinds of operators, each with consistent handling of edge cases:

* Row-level operators return every input row, including duplicates and rows with a null id, with
  their result columns added. An input column of the same name is overwritten.
* Cross-document operators read only the specified columns, which avoids column name collisions,
  and return a new table. Unless documented otherwise, they drop rows with a null id and treat rows
  that share an id as one document.

Nothing else in the library imports this subpackage.
"""
