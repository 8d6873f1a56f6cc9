"""Operators that turn a raw text corpus into training data for language models.

They filter (``toxicity``, ``decontamination``), deduplicate (``exact_dedup``, ``simhash``, ``repeated_passages``),
scan (``secret_scan``, ``license_scan``), extract (``html_extraction``) and write tokens (``token_store``,
``packing``). ``jobs`` runs each on a directory of tables, and ``corpus`` defines their shared edge-case handling.
"""
