"""Preparation of training text: deduplication, quality, scoring, mixing and archives.

Every operator takes DataFrames of documents and returns DataFrames. Shared rules:

* The id column is a whole number. A NULL id is one id of its own that sorts last.
* A NULL text is an empty text. Texts are always read whole.
* Rows that repeat an id are separate documents under that id; each keeps its own row.
* Columns other than the named ones are ignored, whatever their names.
* Empty tables give empty results with the documented columns.
"""
