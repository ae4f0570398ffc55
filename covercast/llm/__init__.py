"""Text preprocessing for language model training: extraction, filtering, deduplication, packing.

Nothing else in the library depends on this subpackage.
"""
