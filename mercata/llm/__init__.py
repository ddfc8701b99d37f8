"""Jobs that turn raw documents into training data for language models.

Each module holds one operator on a documents table (``doc_id``, ``text`` and
any other columns) and the job that applies it to a folder of tables. Nothing
else in the library imports this sub-package.
"""
