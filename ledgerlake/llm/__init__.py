"""Text-corpus operators: preparing documents and web pages for language-model training.

Each module holds one operator with its own interface; ``corpus_queries``
applies them to the corpus tables. Nothing else in the library depends on
this subpackage.
"""
