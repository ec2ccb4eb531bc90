"""Text preprocessing for language model training: extraction, scanning, filtering, deduplication, search and packing.

Nothing else in the library depends on this package.
"""
