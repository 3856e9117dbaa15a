"""Operators that prepare a text corpus for training language models.

An operator takes a DataFrame with a ``text`` column (and a ``doc_id`` where documented) and returns
it with result columns added; search operators return their matches instead. Unless documented otherwise:

- all rows are preserved, including duplicates and rows without an id, and empty input gives empty output;
- null text is treated as an empty string, and text is never truncated;
- a result column overwrites an input column of the same name, and all other columns pass through unchanged.

Nothing else in the library imports this package.
"""
