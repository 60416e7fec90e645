"""Preparing text for language-model training: filters, deduplication, decontamination and packing."""
