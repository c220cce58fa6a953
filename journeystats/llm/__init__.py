"""Preparation of text corpora for language-model training.

Each module is one job over a table of documents, pages or conversations:
``exact_dedup``, ``simhash``, ``quality``, ``mixing``, ``packing``, ``language``,
``chat``, ``html_text``, ``warc``, ``secret_scan``, ``prefix_trie``, ``decontamination`` and ``merkle``. ``queries`` applies them to
the standard tables of a folder.
"""
