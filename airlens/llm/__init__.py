"""Preparation of text corpora for language models.

Operators over tables of documents, pages, vectors and conversations:

* ``chat_format``     - conversations to training strings with a loss mask
* ``html_text``       - visible text of web pages, laid out as rendered
* ``neighbours``      - nearest vectors by cross-polytope hashing
* ``near_duplicates`` - groups of documents with nearly equal wording
* ``contamination``   - documents that hold passages of a benchmark
* ``mixing``          - document rates that bring domains to target shares
* ``fuzzy_lines``     - removal of lines that repeat across documents
* ``sharding``        - uniform shuffle into shards of exact size
* ``token_counts``    - token counts of whole texts
* ``site_quality``    - document quality from text and site evidence
* ``conversation_repair`` - faults of conversations and the cheapest edits that mend them
* ``license_scan``    - licences that texts name, with and/or/with expressions
* ``lexical_search``  - documents ranked for queries by the words they share

``jobs`` applies each to a folder of input tables.  ``words``, ``linking`` and
``tables`` are shared helpers.
"""
