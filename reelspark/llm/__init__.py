"""Operators for preparing language-model training text.

Each module holds one operator over plain DataFrames and a ``*_job(spark, folder)`` that runs it
over the corpus tables of a folder. Nothing outside this subpackage imports it.

* ``secrets``         -- credentials in texts: fixed patterns and sliding-window entropy.
* ``mixing``          -- token budgets for a tree of sources, met by seeded epochs.
* ``near_duplicates`` -- groups of near-equal documents from SetSketch registers.
* ``decontamination`` -- documents that hold benchmark items, found by BM25.
* ``licenses``        -- licence notices by Dice coefficient against templates.
* ``language_model``  -- a Kneser-Ney model counted from the corpus, and its score of each text.
* ``toxicity``        -- deobfuscated toxicity scores learned from labels.
* ``line_dedup``      -- repeated and almost repeated lines.
* ``vector_search``   -- exact top-k inner products with a uniform threshold.
* ``lexical_search`` -- documents ranked for each item, by exact dense matrix products.
* ``simhash``        -- groups of near-equal fingerprints, searched with BK-trees.
* ``periodic_runs``  -- stretches of words that repeat with a period.
* ``web_archive``     -- WARC records in zipped archives, written and read by ranges.

``words``, ``frames`` and ``files`` are shared helpers.
"""
