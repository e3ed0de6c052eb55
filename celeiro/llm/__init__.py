"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless its docstring
says otherwise:

* null text is treated as empty, invalid UTF-8 bytes are decoded as U+FFFD, and text is never truncated;
* the output has one row per input row, including duplicates and null ids, so empty input produces empty output;
* other columns are ignored regardless of name, and operators that return documents pass them through.
"""
