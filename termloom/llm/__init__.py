"""Text preparation for language-model training: extraction, filtering, deduplication, repair, search and tokenization.

Each module implements one job: an entry point that takes ``(spark, table_dir)`` and uses production settings, followed
by the underlying operator, which accepts any DataFrame. ``table_dir`` is a directory containing the Parquet tables
``documents(doc_id, text, lang, source, n_chars)``, ``labels(doc_id, quality, toxic)``, ``benchmark(item_id, text)``,
``pages(page_id, url, html)``, ``conversations(conv_id, turn, role, text)`` and ``embeddings(vec_id, embedding)``.
Where a job can be expressed in SQL, the equivalent query is defined alongside it.

Document operators read the columns ``doc_id`` and ``text``; page operators read ``page_id``, ``url`` and ``html``.
Other columns never affect processing, regardless of their names: reporting operators ignore them, and operators that
filter or transform rows pass them through unchanged. Empty input produces an empty result with the usual schema.
Invalid UTF-8 bytes are read as U+FFFD.
"""
