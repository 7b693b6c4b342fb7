"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``,
``text`` and any other columns) and, where it has one, the job that applies it
to a folder of tables:

* ``quality_rules``      repetition and symbol rules that reject bad texts
* ``quality_classifier`` a factorisation machine scoring text quality
* ``exact_dedup``        copies found by streaming keyed state
* ``simhash``            near copies by bit-sliced fingerprint distances
* ``line_dedup``         sentences, lines or paragraphs repeated across documents
* ``substring_dedup``    long byte strings that occur more than once
* ``mixing``             token budgets over a tree of domains, languages, sources
* ``sharding``           balanced shards by exact key histograms
* ``packing``            fixed windows of token ids over the whole corpus
* ``warc``               metadata and plain-text records made from web responses
* ``best_fit``           whole documents in as few sequences as possible
* ``phrases``            phrases whose words belong together, by language
* ``prefix_trie``        what conversations share from their beginnings
"""
