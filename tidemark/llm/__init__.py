"""Corpus preparation for language-model training.

Operators over tables of documents, web pages and vectors: web archives, quality
and toxicity filters, personal data, near-duplicates, tokenizer encoding, packing,
an n-gram language model and nearest-neighbour search. Each module holds one
operator; ``queries`` holds ready-made jobs of ``(spark, base_dir)``.
"""
