"""Prepare text corpora for LLM training: extraction, filtering, deduplication and tokenisation."""
