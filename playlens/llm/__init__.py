"""Operators for preparing text corpora at scale: filtering, deduplication, tokenising.

Each module holds one operator with its own general interface; ``plans`` holds
the named jobs that apply them to whole tables. Nothing else in the package
imports this subpackage.
"""
