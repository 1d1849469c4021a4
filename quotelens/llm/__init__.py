"""Jobs that prepare text for training language models.

Each module holds one operator over a table of documents, vectors, pages
or chat messages; :mod:`quotelens.llm.queries` applies them to the tables of a
dataset folder.
"""
